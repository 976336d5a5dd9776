"""Categorical encodings: label codes, code tables and one-hot indicator maps.

Categories are learned with one distinct scan and brought back to the
driver, because the output schema (indicator keys, codes) depends on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Categories up to which their indicator maps are made once and sent to every task, not built anew for each row.
SENT_MAPS = 500


def _stack(df: DataFrame, cols: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.explode(cells).alias("cell")).select("cell.*")


def fit_categories(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """{column: distinct non-NULL values in code-point order}."""
    distinct = _stack(df, cols).where(F.col("value").isNotNull()).distinct()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in distinct.collect():
        out[r["column"]].append(r["value"])
    for values in out.values():
        # Python's str ordering is code-point order, as Spark's binary string order.
        values.sort()
    return out


def label_mapping(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, code): 0-based position among the sorted distinct values."""
    distinct = _stack(df, cols).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def _code_of(col: str, values: list[str]) -> Column:
    # One literal, however many values there are.
    place = F.array_position(F.lit(values).cast("array<string>"), F.col(col)) - 1
    code = F.when(place >= 0, place)
    unseen = F.col(col).isNotNull() & code.isNull()
    return F.when(unseen, F.raise_error(F.concat(F.lit(f"unseen {col} value: "), F.col(col)))) \
            .otherwise(code).cast("int")


def label_encode(df: DataFrame, codes: dict[str, list[str]]) -> DataFrame:
    """Replace each column by the code of its value; an unseen value fails the job."""
    return df.withColumns({c: _code_of(c, values) for c, values in codes.items()})


def decode_labels(df: DataFrame, codes: dict[str, list[str]]) -> DataFrame:
    """Inverse of :func:`label_encode`."""
    return df.withColumns({c: F.element_at(F.array(*[F.lit(v) for v in values]), F.col(c) + 1)
                           for c, values in codes.items()})


def indicators(col: str, keys: list[str]) -> Column:
    """ARRAY<INT>: 1 at the place of the key the row holds, 0 elsewhere (NULL: all 0)."""
    if not keys:
        return F.array().cast("array<int>")
    return F.transform(F.lit(keys).cast("array<string>"), lambda k: F.col(col).eqNullSafe(k).cast("int"))


def indicator_map(col: str, keys: list[str]) -> Column:
    """MAP<STRING, INT>: 1 for the key the row holds, 0 for the others (NULL: all 0)."""
    return keyed(indicators(col, keys), keys)


def keyed(values: Column, keys: list[str]) -> Column:
    """The array of a group's indicators as MAP<STRING, INT>."""
    return F.map_from_arrays(F.lit(keys).cast("array<string>"), values) if keys else F.create_map().cast("map<string,int>")


def one_hot(df: DataFrame, specs: list[tuple[str, str]], categories: dict[str, list[str]],
            drop_first: bool = False, drop_source: bool = True) -> DataFrame:
    """Add ``<prefix>_indicators`` maps for each (column, prefix); drop the sources."""
    out = df
    for col, prefix in specs:
        keys = categories[col][1:] if drop_first else categories[col]
        built = indicator_map(col, keys)
        if 0 < len(categories[col]) <= SENT_MAPS:
            maps = df.sparkSession.createDataFrame([(k,) for k in categories[col]], "_key string") \
                .select("_key", indicator_map("_key", keys).alias("_map"))
            out = out.join(F.broadcast(maps), F.col(col) == F.col("_key"), "left").withColumn(
                f"{prefix}_indicators", F.coalesce("_map", built)).drop("_key", "_map")
        else:
            out = out.withColumn(f"{prefix}_indicators", built)
    if drop_source:
        out = out.drop(*[c for c, _ in specs])
    return out


def indicator_columns(specs: list[tuple[str, list[str]]]) -> list[str]:
    """Names of the indicators, in order: ``<prefix>_<key>``."""
    return [f"{p}_{k}" for p, keys in specs for k in keys]
