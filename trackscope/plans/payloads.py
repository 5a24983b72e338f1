"""Jobs that turn landed web-catalogue records into the recent track table,
the artist table, and the merged history-plus-recent table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.config import AUDIO_COLUMNS, CANONICAL_COLUMNS, FEATURES, RECENT_START, YEAR_MAX
from trackscope.functions.dates import release_year, year_from_prefix
from trackscope.functions.text import join_names, to_list_literal as list_literal
from trackscope.operators import cleaning, payloads as ops, versions
from trackscope.operators.profile import table_summary
from trackscope.operators.sampling import modal_group_size
from trackscope.operators.similar import nearest_rows
from trackscope.plans.tables import clean, history
from trackscope.sources import files
from trackscope.sources.landed import scan_landed, typed_records
from trackscope.sources.tables import read_table, table_path


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def dedup_candidates_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First record per (search year, track id)."""
    return ops.dedup_candidates_first(_t(spark, base_dir, "track_payloads"))


def dedup_candidates_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last record's values per (search year, track id), at the first-seen position."""
    return ops.dedup_candidates_last(_t(spark, base_dir, "track_payloads"))


def filter_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search results whose album date starts with the searched year."""
    return ops.filter_release_year(_t(spark, base_dir, "track_payloads")).select(
        "seq", "search_year", "id", F.col("album.release_date").alias("release_date")
    )


def flatten_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search results in the raw recent-track layout."""
    return ops.flatten_tracks(_t(spark, base_dir, "track_payloads"))


def id_from_href(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback-provider features keyed by the id in their link."""
    return ops.id_from_href(_t(spark, base_dir, "fallback_features"))


def enrich_features(spark: SparkSession, base_dir: str, provider: str = "primary") -> DataFrame:
    """Audio features for every candidate id from one provider, unmatched ids kept."""
    tracks = ops.candidate_ids(_t(spark, base_dir, "track_payloads"))
    if provider == "primary":
        records = ops.primary_features(_t(spark, base_dir, "audio_features"))
    else:
        records = ops.id_from_href(_t(spark, base_dir, "fallback_features"))
    return ops.enrich_features(tracks, records, provider).select("id", "matched", *AUDIO_COLUMNS)


def top_n_per_year(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The n most popular candidates of each search year."""
    return ops.top_n_per_year(_t(spark, base_dir, "track_payloads"), n).select("search_year", "id", "rank", "popularity")


def hydrate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates of years lacking popularity replaced by detail records, then re-ranked."""
    cands = ops.dedup_candidates_last(_t(spark, base_dir, "track_payloads"), ops.RECORD_COLUMNS)
    out = ops.hydrate_records(cands, _t(spark, base_dir, "track_details"))
    return out.select("search_year", "id", "rank", "popularity", "duration_ms", "hydrated")


def enrich_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 tracks per year with primary features, canonical columns."""
    out = ops.enrich_inner(_t(spark, base_dir, "track_payloads"), _t(spark, base_dir, "audio_features"))
    return out.select("search_year", "id", *CANONICAL_COLUMNS)


def fix_popularity(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Popularity backfilled from the latest detail records, with fixed and resolved flags.

    With ``output_dir`` the table, the count of fixed ids and the unresolved
    ids are written there.
    """
    out = ops.fix_popularity(_t(spark, base_dir, "track_payloads"), _t(spark, base_dir, "track_details"))
    if output_dir:
        out = files.write_table(out, output_dir, "fixed_popularity")
        files.write_table(ops.fixed_count(out), output_dir, "fixed_count")
        files.write_table(ops.unresolved_ids(out), output_dir, "unresolved_ids")
    return out


def artist_dimension(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The artist table of recent tracks; with ``output_dir`` it is written there."""
    out = ops.artist_dimension(_t(spark, base_dir, "track_payloads"), _t(spark, base_dir, "artist_payloads"))
    return files.write_table(out, output_dir, "artists") if output_dir else out


def join_artist_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display string of each search result's artist list."""
    return _t(spark, base_dir, "track_payloads").select("seq", join_names("artists").alias("artist_names"))


def to_list_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist genre lists rendered as list literal text."""
    return _t(spark, base_dir, "artist_payloads").select("seq", list_literal("genres").alias("genres_text"))


def derive_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release year of each search result from its album date."""
    return _t(spark, base_dir, "track_payloads").select("seq", release_year(F.col("album.release_date")).alias("year"))


def union_aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared history followed by the recent top tracks, in the history's columns."""
    left = history(spark, base_dir).select(*CANONICAL_COLUMNS)
    right = ops.enrich_inner(_t(spark, base_dir, "track_payloads"), _t(spark, base_dir, "audio_features"))
    out = ops.union_aligned(left, right, "release_date")
    return out.select("source", *CANONICAL_COLUMNS)


def build_recent(
    spark: SparkSession,
    base_dir: str,
    top_n: int = 50,
    max_hydrate: int | None = None,
    provider: str = "auto",
    output_dir: str | None = None,
) -> DataFrame:
    """The raw recent track table built from landed records in one plan for all years.

    Per search year: keep results released that year, deduplicate by id (last
    values at the first position), hydrate all candidates of years lacking popularity, keep the
    top ``top_n``, attach audio features from one provider (tracks without
    features kept), and flatten. The provider is ``primary``, ``fallback``,
    or with ``auto`` the primary one unless its table is missing. With ``output_dir`` the track table and the
    artist table are written.
    """
    payloads = _t(spark, base_dir, "track_payloads")
    released = ops.filter_release_year(payloads)
    cands = ops.dedup_candidates_last(released, ops.RECORD_COLUMNS)
    chosen = ops.hydrate_records(cands, _t(spark, base_dir, "track_details"), max_hydrate, top=top_n)
    if provider == "auto":
        provider = "primary" if files.path_exists(spark, table_path(base_dir, "audio_features")) else "fallback"
    if provider == "primary":
        records = ops.primary_features(_t(spark, base_dir, "audio_features"))
    else:
        records = ops.id_from_href(_t(spark, base_dir, "fallback_features"))
    flat = chosen.select(
        "search_year",
        "rank",
        "id",
        "name",
        F.coalesce(F.col("popularity"), F.lit(0)).cast("int").alias("popularity"),
        F.coalesce(F.col("duration_ms"), F.lit(0)).cast("bigint").alias("duration_ms"),
        F.when(F.col("explicit"), F.lit(1)).otherwise(F.lit(0)).alias("explicit"),
        list_literal(F.transform("artists", lambda a: a["name"])).alias("artists"),
        list_literal(F.transform("artists", lambda a: a["id"])).alias("id_artists"),
        F.coalesce(F.col("album.release_date"), F.lit("")).alias("release_date"),
    )
    tracks = ops.enrich_features(flat, records, provider).select("search_year", "rank", *ops.RAW_TRACK_COLUMNS)
    if output_dir:
        tracks = files.write_table(tracks, output_dir, "recent_tracks")
        chosen_payloads = chosen.select("seq", "artists")
        files.write_table(ops.artist_dimension(chosen_payloads, _t(spark, base_dir, "artist_payloads")), output_dir, "artists")
    return tracks


def study_stack(hist: DataFrame, recent: DataFrame | None) -> DataFrame:
    """Prepared history and recent tracks as one table, each row with its ``source``, ``source_row`` and place in the stack.

    History comes first, by line; recent tracks follow by search year and rank.
    """
    place = "struct<side: int, first: bigint, second: int>"
    lines = hist.select(
        F.lit("history").alias("source"), F.col("line_no").cast("string").alias("source_row"),
        F.struct(F.lit(0), "line_no", F.lit(0)).cast(place).alias("place"), *CANONICAL_COLUMNS,
    )
    if recent is None:
        return lines
    tracks = recent.withColumn("year", year_from_prefix("release_date")).select(
        F.lit("recent").alias("source"), F.concat_ws("/", "search_year", "id").alias("source_row"),
        F.struct(F.lit(1), "search_year", "rank").cast(place).alias("place"),
        *[F.col(c).cast(t).alias(c) for c, t in hist.select(*CANONICAL_COLUMNS).dtypes],
    )
    return lines.unionByName(tracks)


def unified_study_table(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The study's final table: history up to 2020 and the recent top tracks, cleaned as one.

    Of rows with the same delivered artists, name and year the first one in
    the stack stays, so history wins over a recent track. Without landed
    search results the table is the cleaned history. With ``output_dir`` the
    stack, the clean table and its summary are written there.
    """
    landed = files.path_exists(spark, table_path(base_dir, "track_payloads"))
    stack = study_stack(history(spark, base_dir), build_recent(spark, base_dir) if landed else None)
    if output_dir:
        stack = files.write_table(stack, output_dir, "merged_tracks")
    table = cleaning.clean_tracks(stack, order_col="place", keep=("source", "source_row"))
    table = table.select("source", "source_row", *CANONICAL_COLUMNS)
    if output_dir:
        table = files.write_table(table, output_dir, "study_table")
        files.write_table(table_summary(table), output_dir, "study_table_summary")
    return table


def merge_and_clean(spark: SparkSession, base_dir: str, tracks_per_year: int | None = None) -> DataFrame:
    """History of 1980-2020 merged with the recent top tracks, deduplicated and gap-filled.

    The per-year quota defaults to the history's most common tracks-per-year
    count. Recent candidates are the first record per id, ranked by
    popularity; tracks without primary features are dropped. After the
    union (history first), the first row per (artists, name, year) is kept,
    missing names become Unknown, and historical gaps in the numeric columns
    take the historical median (else overall, else 0). Nothing is clipped.
    """
    hist = history(spark, base_dir)
    payloads = _t(spark, base_dir, "track_payloads")
    if tracks_per_year is None:
        tracks_per_year = int(modal_group_size(hist).first()[0])
    firsts = ops.dedup_candidates_first(payloads, ("name", "popularity", "duration_ms", "artists"))
    ranked = ops.rank_by_popularity(firsts.withColumn("first_seq", F.col("seq"))).where(F.col("rank") <= tracks_per_year)
    feats = ops.primary_features(_t(spark, base_dir, "audio_features")).drop("seq")
    recent = ranked.join(feats, "id", "inner").select(
        join_names("artists").alias("artists"),
        "name",
        F.col("duration_ms").cast("double").alias("duration_ms"),
        F.col("search_year").cast("int").alias("year"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
        F.col("popularity").cast("double").alias("popularity"),
        F.struct(F.lit(1).alias("side"), F.col("seq").alias("pos")).alias("_order"),
    )
    # History rows come first, in line order; recent rows follow in arrival order.
    left = hist.select(*CANONICAL_COLUMNS, F.struct(F.lit(0).alias("side"), F.col("line_no").alias("pos")).alias("_order"))
    merged = left.unionByName(recent)
    deduped = cleaning.dedup_keep_first(merged, ["artists", "name", "year"], "_order")
    texts = deduped.withColumns(
        {"artists": F.coalesce("artists", F.lit("Unknown")), "name": F.coalesce("name", F.lit("Unknown"))}
    )
    numeric = ("duration_ms",) + FEATURES + ("popularity",)
    historical = ~F.col("year").between(RECENT_START, YEAR_MAX)
    filled = cleaning.impute_scoped_median(texts, numeric, historical)
    return filled.select(*CANONICAL_COLUMNS)


def dedup_candidates(spark: SparkSession, base_dir: str, keep: str = "first") -> DataFrame:
    """One search result per (search year, id): ``first`` keeps the first record, ``last`` the last values."""
    payloads = _t(spark, base_dir, "track_payloads")
    if keep == "first":
        return ops.dedup_candidates_first(payloads)
    if keep == "last":
        return ops.dedup_candidates_last(payloads)
    raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")


def optional_source(spark: SparkSession, base_dir: str, name: str = "track_payloads") -> DataFrame:
    """The recent search results as an optional second source in the history's layout.

    A missing or empty table gives an empty table with the history's columns,
    so a merge with the history still runs.
    """
    hist = history(spark, base_dir).select(*CANONICAL_COLUMNS)
    found = files.optional_source(spark, table_path(base_dir, name), hist, reader=lambda s, path: s.read.parquet(path))
    if found.columns == hist.columns:
        return found
    recent = ops.flatten_tracks(found).withColumn("year", release_year(F.col("release_date")))
    return cleaning.conform_schema(recent, [(c, t) for c, t in hist.dtypes])


def union_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search results and detail records, each flattened to the raw recent layout, as one bag of rows."""
    batches = [
        ops.flatten_tracks(_t(spark, base_dir, name)).withColumn("batch", F.lit(name))
        for name in ("track_payloads", "track_details")
    ]
    return ops.union_batches(batches)


def normalize_provider_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate ids with the fallback provider's twelve audio columns.

    Ids without a record get nulls; a present record without a time
    signature gets 4.
    """
    return enrich_features(spark, base_dir, provider="fallback")


def json_payload_scan(spark: SparkSession, base_dir: str, kind: str = "tracks") -> DataFrame:
    """Landed records of one kind parsed into their typed payload columns."""
    records, _ = scan_landed(_t(spark, base_dir, "landed_files"))
    return typed_records(records, kind)


def track_versions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which values each recent track's record held from when to when, over all its fetches.

    With ``output_dir`` the history written there is brought up to date with
    the fetches it does not hold yet.
    """
    log = versions.fetches(_t(spark, base_dir, "track_payloads"), 0).unionByName(versions.fetches(_t(spark, base_dir, "track_details"), 1))
    return versions.update_history(log, output_dir) if output_dir else versions.versions(log)


def similar_tracks(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each recent track the ``k`` tracks of the clean table that sound most alike."""
    return nearest_rows(enrich_features(spark, base_dir), clean(spark, base_dir), k)


def recent_track_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search year, what the recent candidates lack before and after hydration and enrichment."""
    candidates = ops.dedup_candidates_last(_t(spark, base_dir, "track_payloads"), ops.RECORD_COLUMNS)
    primary, fallback = ops.primary_features(_t(spark, base_dir, "audio_features")), ops.id_from_href(_t(spark, base_dir, "fallback_features"))
    return ops.recent_quality(candidates, _t(spark, base_dir, "track_details"), primary, fallback)


def provider_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the two feature providers agree on the tracks that both know."""
    return ops.provider_agreement(ops.primary_features(_t(spark, base_dir, "audio_features")), ops.id_from_href(_t(spark, base_dir, "fallback_features")))
