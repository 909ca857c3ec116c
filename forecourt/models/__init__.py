"""Price models, either externally supplied or trained on listings and sales."""
