"""Typing, deduplication, imputation and bounding of the historical track export.

The export arrives as text. Each step is a ``DataFrame -> DataFrame`` operator,
and ``clean_tracks`` chains them in the order that defines the study table:
filter years, drop repeated natural keys, normalise text, parse numbers,
fill historical gaps with medians, drop incomplete recent rows, clip, replace
historical outliers and fill popularity.

Medians are exact (``median`` interpolates between the middle two values),
computed once per round, when the cleaning is set up, and enter the rows as
numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.config import (
    CANONICAL_COLUMNS,
    DURATION_BOUNDS,
    FEATURES,
    HISTORY_END,
    LOUDNESS_BOUNDS,
    MISSING_TOKENS,
    POPULARITY_BOUNDS,
    RECENT_START,
    TEMPO_BOUNDS,
    UNIT_FEATURES,
    YEAR_MAX,
    YEAR_MIN,
)
from trackscope.functions.dates import release_year
from trackscope.session import materialize
from trackscope.functions.text import (
    normalize_list_string,
    null_if_missing,
    parse_integral_year,
    parse_number,
    parse_numbers,
    strip_ws,
)

# Numeric text columns of the historical export, in export order.
EXPORT_NUMERIC_COLUMNS = (
    "year",
    "duration_ms",
    "explicit",
    "key",
    "mode",
) + FEATURES + ("popularity",)

DEFAULT_BOUNDS = {
    **{c: (0.0, 1.0) for c in UNIT_FEATURES},
    "loudness": LOUDNESS_BOUNDS,
}


def coerce_numeric(
    raw: DataFrame,
    columns: Sequence[str] = EXPORT_NUMERIC_COLUMNS,
    keep: Sequence[str] = ("line_no", "id"),
    add_missing: bool = True,
) -> DataFrame:
    """Parse text columns as doubles: junk, tokens and NaN become null.

    With ``add_missing`` a listed column absent from the input is added as
    null; otherwise it is skipped.
    """
    present = set(raw.columns)
    out = [F.col(c) for c in keep if c in present]
    for c in columns:
        if c in present:
            out.append(parse_number(c).alias(c))
        elif add_missing:
            out.append(F.lit(None).cast("double").alias(c))
    return raw.select(*out)


def filter_year_range(df: DataFrame, start_year: int, end_year: int, col: str = "year") -> DataFrame:
    """Keep rows whose year lies in the inclusive range; null years are dropped."""
    return df.where(F.col(col).between(start_year, end_year))


def prepare_history(
    raw: DataFrame,
    start_year: int = YEAR_MIN,
    end_year: int = HISTORY_END,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """The historical export in the canonical layout, typed but not cleaned.

    Year comes from the table's year column (integral values only), or from
    the release date where there is no such column. Text
    stays as delivered except that missing tokens become null. Nothing is
    filled, clipped or deduplicated; ``line_no`` identifies the line.
    """
    numeric = ("duration_ms",) + FEATURES + ("popularity",)
    typed = raw.select(
        null_if_missing("artists", tokens).alias("artists"),
        null_if_missing("name", tokens).alias("name"),
        *[parse_number(c).alias(c) for c in numeric],
        delivered_year(raw, tokens).alias("year"),
        "line_no",
    )
    return filter_year_range(typed, start_year, end_year).select(*CANONICAL_COLUMNS, "line_no")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key; null keys compare equal.

    Written as a grouped ``min`` over a struct led by the order column, so a
    hot key is collapsed map-side before the shuffle instead of landing whole
    in one window partition. Rows are sorted for it, and numbers, the keys'
    hashes, are sorted faster than texts that begin alike. The keys are not
    in the struct, so that their texts are moved once.
    """
    others = [c for c in df.columns if c != order_col and c not in keys]
    first = F.min(F.struct(order_col, *others)).alias("_first")
    kept = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(first)
    return kept.select(*[F.col(c if c in keys else f"_first.{c}").alias(c) for c in df.columns])


def clip_ranges(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Clamp each column to its bounds; null stays null."""
    def clip(c: str, lo: float, hi: float) -> Column:
        v = F.col(c)
        return F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)

    return df.withColumns({c: clip(c, lo, hi) for c, (lo, hi) in bounds.items() if c in df.columns})


def scoped_medians(df: DataFrame, columns: Iterable[str], scope: Column) -> dict[str, float | None]:
    """Each column's median within ``scope``, else its overall median; None for a column without values.

    Values are unpivoted and grouped by column name, so each column's exact
    median buffer (one entry per distinct value, combined map-side) is merged
    in a task of its own instead of every column's in one final task. The
    medians are numbers, so that whatever reads the rows later doesn't look
    for them again.
    """
    columns = list(columns)
    found = _medians(df.where(scope), columns)
    return found | _medians(df, [c for c in columns if found[c] is None])


def _medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    entries = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns])
    found = df.select(F.explode(entries).alias("_e")).groupBy("_e.c").agg(F.median("_e.v").alias("median")).collect()
    return {**dict.fromkeys(columns), **{r["c"]: r["median"] for r in found}}


def impute_scoped_median(
    df: DataFrame,
    columns: Sequence[str],
    scope: Column,
    zero_fallback: bool = True,
) -> DataFrame:
    """Fill nulls of rows in ``scope`` with the in-scope median, else the overall median, else 0."""
    fills = {}
    for c, median in scoped_medians(df, columns, scope).items():
        fill = 0.0 if median is None and zero_fallback else median
        fills[c] = F.when(scope & F.col(c).isNull(), F.lit(fill)).otherwise(F.col(c))
    return df.withColumns(fills)


def conform_schema(df: DataFrame, schema: Sequence[tuple[str, str]], keep_extra: bool = False) -> DataFrame:
    """Impose a layout: listed columns in order and cast to their types.

    A listed column absent from the input is added as a typed null. Other
    columns are dropped, or with ``keep_extra`` kept after the listed ones
    in their input order.
    """
    present = set(df.columns)
    listed = [name for name, _ in schema]
    out = [
        (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in schema
    ]
    if keep_extra:
        out += [F.col(c) for c in df.columns if c not in listed]
    return df.select(*out)


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the listed columns."""
    return df.dropna(subset=list(subset))


def fill_trim_text(df: DataFrame, columns: Sequence[str], fill: str = "Unknown", strip: bool = True) -> DataFrame:
    """Null or absent text columns become ``fill``; with ``strip`` Unicode whitespace is trimmed after."""
    out = {}
    for c in columns:
        v = F.coalesce(F.col(c), F.lit(fill)) if c in df.columns else F.lit(fill)
        out[c] = strip_ws(v) if strip else v
    return df.withColumns(out)


def replace_out_of_range(df: DataFrame, bounds: dict[str, tuple[float, float]], scope: Column) -> DataFrame:
    """Values of rows in ``scope`` strictly outside their bounds become the in-scope median.

    The median is taken over the current values, outliers included; when no
    in-scope value exists the overall median is used, else 0. Rows outside
    ``scope`` and nulls are left as they are.
    """
    out = {}
    for c, median in scoped_medians(df, [c for c in bounds if c in df.columns], scope).items():
        lo, hi = bounds[c]
        v = F.col(c)
        out[c] = F.when(scope & ((v < lo) | (v > hi)), F.lit(median or 0.0)).otherwise(v)
    return df.withColumns(out)


def delivered_year(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The year of each row: its ``year`` if the table has such a column, else that of its ``release_date``.

    A table with neither column is an error.
    """
    if "year" in raw.columns:
        typed = raw.schema["year"].dataType.typeName() != "string"
        # Tokens without a digit don't parse as a year anyway.
        numbers = [t for t in tokens if any(c.isdigit() for c in t)]
        text = null_if_missing("year", numbers) if numbers else F.col("year")
        return F.col("year").try_cast("int") if typed else parse_integral_year(text)
    if "release_date" in raw.columns:
        return release_year(null_if_missing("release_date", tokens))
    raise ValueError("the table has neither a year nor a release_date column")


def clean_tracks(
    raw: DataFrame,
    *,
    order_col: str = "line_no",
    keep: Sequence[str] = ("id", "line_no"),
    year_min: int = YEAR_MIN,
    year_max: int = YEAR_MAX,
    recent_start: int = RECENT_START,
    features: Sequence[str] = FEATURES,
    bounds: dict[str, tuple[float, float]] | None = None,
    tempo_bounds: tuple[float, float] = TEMPO_BOUNDS,
    duration_bounds: tuple[float, float] = DURATION_BOUNDS,
    popularity_bounds: tuple[float, float] = POPULARITY_BOUNDS,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """The clean study table, one row per kept track.

    Steps, in order: null the missing tokens; read the year (integral,
    ``year_min``..``year_max``), or that of the release date where the table
    has no year column; keep the lowest ``order_col`` per
    ``(artists, name, year)`` as delivered, or, where one of these columns is
    absent, one of the rows that are equal throughout; fill and strip names; normalise
    artist lists; parse numbers; fill historical (year < ``recent_start``)
    gaps in the features and duration with the historical median, else the
    overall one, else 0; drop rows still incomplete; clip; replace historical
    tempo and duration outliers by the historical median of the current
    values; fill historical popularity with its median and clip it. The
    columns in ``keep`` are passed through. Columns may be text or typed
    already.
    """
    bounds = DEFAULT_BOUNDS if bounds is None else bounds
    fill_cols = tuple(features) + ("duration_ms",)
    natural_key = ("artists", "name", "year")
    has_key = set(natural_key) <= set(raw.columns)
    delivered = raw if has_key else raw.dropDuplicates()

    def text(c: str) -> Column:
        return (null_if_missing(c, tokens) if c in raw.columns else F.lit(None).cast("string")).alias(c)

    # All texts of numbers go through one short expression. One for each, side by side, would be too much code for Spark to run fast.
    numbers = (*fill_cols, "popularity")
    as_text = [c for c in numbers if raw.schema[c].dataType.typeName() == "string"]

    def number(c: str) -> Column:
        return (F.col("_numbers")[as_text.index(c)] if c in as_text else F.col(f"_{c}")).alias(c)

    carried = [*dict.fromkeys([order_col, *keep])]
    read = delivered.select(
        *carried,
        text("artists"),
        text("name"),
        delivered_year(raw, tokens).alias("year"),
        *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"_{c}") for c in numbers if c not in as_text],
        parse_numbers(as_text).alias("_numbers"),
    )
    typed = filter_year_range(read, year_min, year_max).select(*carried, "artists", "name", "year", *[number(c) for c in numbers])
    deduped = dedup_keep_first(typed, natural_key, order_col) if has_key else typed
    # Both median rounds and the final projection read the deduplicated rows:
    # write them once instead of scanning and parsing the export per branch.
    # Texts are normalised after that, so only for readers that ask for them.
    texts = materialize(deduped, "deduplicated").withColumns(
        {
            "name": strip_ws(F.coalesce(F.col("name"), F.lit("Unknown"))),
            "artists": normalize_list_string("artists", tokens),
        }
    )
    historical = F.col("year") < recent_start
    filled = impute_scoped_median(texts, fill_cols, historical).dropna(subset=list(fill_cols))
    clipped = clip_ranges(filled, bounds)

    # Second round: medians of the current values, outliers included.
    medians = scoped_medians(clipped, ("tempo", "duration_ms", "popularity"), historical)

    def replace_outside(c: str, lo: float, hi: float) -> Column:
        v = F.col(c)
        return F.when(historical & ((v < lo) | (v > hi)), F.lit(medians[c] or 0.0)).otherwise(v)

    pop = F.col("popularity")
    pop = F.when(historical & pop.isNull(), F.lit(medians["popularity"])).otherwise(pop)
    lo, hi = popularity_bounds
    replaced = clipped.withColumns(
        {
            "tempo": replace_outside("tempo", *tempo_bounds),
            "duration_ms": replace_outside("duration_ms", *duration_bounds),
            "popularity": F.when(pop < lo, F.lit(lo)).when(pop > hi, F.lit(hi)).otherwise(pop),
        }
    )
    return replaced.select(*CANONICAL_COLUMNS, *keep)


def canonical_from_clean(clean: DataFrame) -> DataFrame:
    """Project a clean table onto the canonical 14 columns."""
    return clean.select(*CANONICAL_COLUMNS)


def cleaning_audit(raw: DataFrame, columns: Sequence[str] = FEATURES + ("duration_ms", "popularity"), id_col: str = "line_no") -> DataFrame:
    """Every value of the clean table that differs from the number delivered for it, and why.

    ``imputed`` values stand where no number was delivered, ``replaced``
    ones for a tempo or duration out of bounds, ``clipped`` ones for any
    other value out of bounds. The delivered text travels with its line
    through the cleaning, so nothing is joined.
    """
    marked = raw.withColumn("_delivered", F.struct(*columns))
    table = clean_tracks(marked, keep=(id_col, "_delivered"))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"), F.col(f"_delivered.{c}").alias("delivered"), F.col(c).alias("clean"),
                F.lit("replaced" if c in ("tempo", "duration_ms") else "clipped").alias("action"),
            )
            for c in columns
        ]
    )
    number = parse_number("delivered")
    return (
        table.select(id_col, F.explode(cells).alias("_c"))
        .select(id_col, "_c.*")
        .where(F.col("clean").isNotNull() & ~number.eqNullSafe(F.col("clean")))
        .withColumn("action", F.when(number.isNull(), F.lit("imputed")).otherwise(F.col("action")))
    )


def dropped_lines(raw: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX, recent_start: int = RECENT_START) -> DataFrame:
    """Every line that the clean table lacks, and why: its ``year``, a ``duplicate`` or ``incomplete``.

    The first reason that applies is given. For a duplicate ``kept_line_no``
    is the line with the same delivered artists, name and year that came
    first. Only recent lines can be incomplete, since historical gaps are
    filled.
    """
    key = ["artists", "name", "year"]
    lines = raw.dropDuplicates(["line_no"]).select(
        "line_no", "id", null_if_missing("artists").alias("artists"), null_if_missing("name").alias("name"), delivered_year(raw).alias("year"),
        F.exists(F.array(*[parse_number(c) for c in (*FEATURES, "duration_ms")]), lambda v: v.isNull()).alias("gaps"),
    )
    in_range = F.coalesce(F.col("year").between(year_min, year_max), F.lit(False))
    # Only keys that come more than once are joined, and each is one row.
    firsts = lines.where(in_range).groupBy(*key).agg(F.min("line_no").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    named = firsts.select(F.col("first"), *[F.col(c).alias(f"_{c}") for c in key])
    joined = lines.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left")
    duplicate = in_range & (F.col("first") < F.col("line_no"))
    reason = F.when(~in_range, "year").when(duplicate, "duplicate").when(F.col("gaps") & (F.col("year") >= recent_start), "incomplete")
    return joined.select("line_no", "id", reason.alias("reason"), F.when(duplicate, F.col("first")).alias("kept_line_no")).where("reason is not null")
