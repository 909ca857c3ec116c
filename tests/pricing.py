"""Example user-defined pricing functions for the tests. They do not depend on the library."""

import json
from pathlib import Path

import pandas as pd
from pyspark import TaskContext


def price_frame(requests: pd.DataFrame) -> pd.DataFrame:
    valid_requests = requests.dropna(subset=["model_price", "select_mile"])
    base_price = valid_requests["model_price"] - valid_requests["select_mile"]
    return pd.concat(
        pd.DataFrame(
            {
                "province": province,
                "fb": base_price + markup,
                "pm": (base_price + markup) / 2,
            }
        )
        for province, markup in (("east", 0), ("west", 2))
    )


def price_one(request: dict) -> list[dict]:
    if request["model_price"] is None or request["select_mile"] is None:
        return []
    base_price = request["model_price"] - request["select_mile"]
    return [
        {
            "province": province,
            "fb": base_price + markup,
            "pm": (base_price + markup) / 2,
        }
        for province, markup in (("east", 0), ("west", 2))
    ]


def load_terms(folder: Path) -> dict:
    terms = json.loads((folder / "terms/shares.json").read_text())
    _log_call("load", terms)
    return terms


def price_by_terms(request: dict, terms: dict) -> list[dict]:
    _log_call("price", terms)
    return [
        {"province": "east", "fb": terms["share"] * request["model_price"], "pm": 1.0}
    ]


def _log_call(call_name: str, terms: dict) -> None:
    with open(terms["diary"], "a") as log_file:
        log_file.write(f"{call_name} {TaskContext.get().taskAttemptId()}\n")
