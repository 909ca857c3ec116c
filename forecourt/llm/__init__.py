"""Text corpus and embedding preprocessing for language model training.

Operators take DataFrames with fixed column names (`doc_id` and `text`, `page_id` and `html`, `vec_id`
and `embedding`). `queries` applies each operator to a data directory. Nothing else in the library
depends on this package.
"""
