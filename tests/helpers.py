"""Small helpers shared by the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pricetide.schemas import CARDS_SCHEMA


def card_rows(spark, rows: list[dict]):
    """A card table with the full schema; unspecified columns are null."""
    names = [f.name for f in CARDS_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, CARDS_SCHEMA)


def pack(points: list[tuple[str, object]]) -> str:
    """Pack (date, price) pairs the way the scraped histories are written."""
    return "[" + ", ".join(f"'{d}', {p}" for d, p in points) + "]"


def _scalar(v):
    if v is None or v is pd.NA or v is np.ma.masked:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    return v


def _cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_scalar(x) for x in list(v)])
    return str(_scalar(v))


def normalised(df: pd.DataFrame) -> pd.DataFrame:
    """Order-independent, rounding-tolerant form of a result for comparison."""
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6).map(_cell)
        else:
            df[c] = df[c].map(_cell)
    return df.sort_values(list(df.columns)).reset_index(drop=True)
