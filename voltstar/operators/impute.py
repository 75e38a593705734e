"""Median imputation of numeric columns.

``exact_medians`` finds exact medians without funnelling a column through one
task.  Spark's ``median`` aggregate merges every distinct value of a column in
a single buffer; on a very large table that buffer is the whole column.
Instead this runs a distributed selection by histogram refinement:

1. one aggregate gives each column's count, minimum, maximum and two
   quantiles from Spark's mergeable sketch just below and above the middle;
   a second aggregate counts the values below and between those quantiles,
   which proves (or, should the sketch be off, disproves) that the middle
   ranks lie between them; otherwise the search starts from the full range;
2. each round splits the interval known to hold a middle rank into equal-width
   buckets and counts values per bucket with a partial (map-side) aggregate,
   so only ``columns x buckets`` rows are shuffled; the bucket holding the rank
   becomes the next interval;
3. once an interval holds at most ``collect_limit`` values (or one distinct
   value) those few values are fetched and the rank is read off.

Every round is a scan of the numeric columns plus a tiny aggregate; there is
no shuffle of the data itself and no group that grows with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from voltstar.functions.rounding import missing_if_nan


@dataclass
class _Search:
    column: str
    rank: int       # 0-based rank sought among the column's non-missing values
    lo: float       # interval holding the rank, both ends included
    hi: float
    below: int      # values strictly below lo
    inside: int     # values within [lo, hi]


def numeric_columns(df: DataFrame, skip: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of numeric columns of ``df``, minus ``skip``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select([missing_if_nan(F.col(c).cast("double")).alias(c) for c in columns])


def exact_medians(
    df: DataFrame,
    columns: list[str],
    buckets: int = 1024,
    collect_limit: int = 10_000,
    sketch_accuracy: int = 10_000,
    sketch_margin: float = 0.002,
) -> dict[str, float | None]:
    """Exact median of each column's non-missing values (NaN is missing).

    The middle value, or the mean of the two middle values for an even count;
    ``None`` for a column with no values.  Repeated rows count each time.
    """
    if not columns:
        return {}
    vals = _values(df, columns)
    probes = [0.5 - sketch_margin, 0.5 + sketch_margin]
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.percentile_approx(c, probes, sketch_accuracy).alias(f"q{i}"),
        ]
    stats = vals.agg(*aggs).first()

    counts: dict[str, int] = {}
    seeds: dict[str, tuple[float, float]] = {}
    for i, c in enumerate(columns):
        n = counts[c] = stats[f"n{i}"]
        if n and stats[f"q{i}"] is not None:
            seeds[c] = (stats[f"q{i}"][0], stats[f"q{i}"][1])
    checked = _check_seeds(vals, seeds)

    searches: list[_Search] = []
    for i, c in enumerate(columns):
        n = counts[c]
        if not n:
            continue
        for rank in sorted({(n - 1) // 2, n // 2}):
            seed = checked.get(c)
            if seed is not None and seed[2] <= rank < seed[2] + seed[3]:
                searches.append(_Search(c, rank, seed[0], seed[1], seed[2], seed[3]))
            else:
                searches.append(_Search(c, rank, stats[f"lo{i}"], stats[f"hi{i}"], 0, n))

    found: dict[tuple[str, int], float] = {}
    while searches:
        pending = []
        for s in searches:
            if s.lo == s.hi:
                found[(s.column, s.rank)] = s.lo
            else:
                pending.append(s)
        small = [s for s in pending if s.inside <= collect_limit]
        large = [s for s in pending if s.inside > collect_limit]
        if small:
            _finish_small(vals, small, found)
        searches = _refine(vals, large, buckets) if large else []

    result: dict[str, float | None] = {}
    for c in columns:
        n = counts[c]
        if not n:
            result[c] = None
        else:
            a, b = found[(c, (n - 1) // 2)], found[(c, n // 2)]
            result[c] = a if (n % 2) else (a + b) / 2.0
    return result


def _check_seeds(vals: DataFrame, seeds: dict[str, tuple[float, float]]) -> dict[str, tuple[float, float, int, int]]:
    """Exact counts below and within each sketch interval, in one aggregate.

    Returns (lo, hi, values below lo, values within [lo, hi]) per column.
    """
    if not seeds:
        return {}
    aggs = []
    for i, (c, (lo, hi)) in enumerate(seeds.items()):
        v = F.col(c)
        aggs += [F.count_if(v < F.lit(lo)).alias(f"b{i}"), F.count_if(v.between(lo, hi)).alias(f"w{i}")]
    row = vals.agg(*aggs).first()
    return {c: (lo, hi, row[f"b{i}"], row[f"w{i}"]) for i, (c, (lo, hi)) in enumerate(seeds.items())}


def _interval_groups(searches: list[_Search]) -> dict[tuple[str, float, float], list[_Search]]:
    groups: dict[tuple[str, float, float], list[_Search]] = {}
    for s in searches:
        groups.setdefault((s.column, s.lo, s.hi), []).append(s)
    return groups


def _finish_small(vals: DataFrame, small: list[_Search], found: dict) -> None:
    # Fetch the few values inside each small interval; their number was
    # counted exactly beforehand, so the fetch is bounded.
    groups = _interval_groups(small)
    picks = []
    inside = F.lit(False)
    for gid, (column, lo, hi) in enumerate(groups):
        v = F.col(column)
        inside = inside | v.between(lo, hi)
        picks.append(F.when(v.between(lo, hi), F.struct(F.lit(gid).alias("g"), v.alias("v"))))
    rows = (
        vals.where(inside)
        .select(F.explode(F.array(*picks)).alias("p"))
        .where(F.col("p").isNotNull())
        .select("p.g", "p.v")
        .collect()
    )
    by_group: dict[int, list[float]] = {}
    for r in rows:
        by_group.setdefault(r["g"], []).append(r["v"])
    for gid, members in enumerate(groups.values()):
        values = sorted(by_group.get(gid, []))
        for s in members:
            found[(s.column, s.rank)] = values[s.rank - s.below]


def _refine(vals: DataFrame, large: list[_Search], buckets: int) -> list[_Search]:
    groups = _interval_groups(large)
    tagged = []
    inside = F.lit(False)
    for gid, (column, lo, hi) in enumerate(groups):
        v = F.col(column)
        # Halves keep hi - lo finite for values near the double range limits.
        half_lo, half_width = lo * 0.5, hi * 0.5 - lo * 0.5
        bucket = F.least(
            F.floor((v * 0.5 - F.lit(half_lo)) / F.lit(half_width) * F.lit(float(buckets))),
            F.lit(buckets - 1),
        ).cast("int")
        inside = inside | v.between(lo, hi)
        tagged.append(F.when(v.between(lo, hi), F.struct(F.lit(gid).alias("g"), bucket.alias("b"), v.alias("v"))))
    hist = (
        vals.where(inside)
        .select(F.explode(F.array(*tagged)).alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy(F.col("t.g").alias("g"), F.col("t.b").alias("b"))
        .agg(F.count("*").alias("n"), F.min("t.v").alias("lo"), F.max("t.v").alias("hi"))
        .collect()
    )
    per_group: dict[int, list] = {}
    for r in hist:
        per_group.setdefault(r["g"], []).append(r)
    refined = []
    for gid, members in enumerate(groups.values()):
        bins = sorted(per_group.get(gid, []), key=lambda r: r["b"])
        for s in members:
            seen = s.below
            for r in bins:
                if seen + r["n"] > s.rank:
                    refined.append(_Search(s.column, s.rank, r["lo"], r["hi"], seen, r["n"]))
                    break
                seen += r["n"]
    return refined


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Near-median of each column from Spark's mergeable quantile sketch.

    One partial aggregate; the rank error is at most about ``1 / accuracy`` of
    the column's count.  ``None`` for a column with no values.
    """
    if not columns:
        return {}
    vals = _values(df, columns)
    row = vals.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_missing(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace null and NaN in each column by its fill value; columns become double."""
    return df.withColumns(
        {
            c: F.coalesce(missing_if_nan(F.col(c).cast("double")), F.lit(v).cast("double"))
            for c, v in fills.items()
        }
    )


def impute_median(
    df: DataFrame,
    columns: list[str] | None = None,
    skip: tuple[str, ...] | list[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Fill the gaps of every numeric column with its median over the whole input.

    ``columns`` defaults to all numeric columns except ``skip`` (identifiers
    that are never missing keep their type).  Imputed columns become double;
    a column with no values stays missing.  ``exact=False`` uses the sketch.
    """
    cols = columns if columns is not None else numeric_columns(df, skip)
    medians = exact_medians(df, cols) if exact else approx_medians(df, cols)
    return fill_missing(df, medians)
