"""Media lake, Raw → Trusted: local credit files and API listing/detail envelopes.

Raw inputs, as landed:

- local credits: one row per line of a pipe-delimited file, all text, with
  the file's ``source_file`` path (``raw/local/csv/{movies|series}/yyyy/MM/dd/…``)
  and ``landed_at``; ``\\N`` and empty fields mean NULL.
- API envelopes: one row per landed JSON file (``file_path``, ``landed_at``,
  ``start_page``, ``end_page``, ``registry_count``) with its ``results`` array.

The trusted tables type, rename and recode those rows in single projections
(no shuffle) and are written partitioned by ``ingestion_date``, the dated
folder of the file.  Queries that need "the latest record of a title" pick
it with one ``max_by`` aggregate keyed by (kind, id), ordered by landing
time, file path and position in the file, so the answer does not depend on
the order in which files are processed.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.functions.dates import decade_expr
from cascata.functions.text import NULL_TOKENS, null_if_token, recode_expr
from cascata.operators.keys import assert_unique, assign_dense_ids, md5_key
from cascata.operators.relational import conform_schema, key_hash_fraction, sample_stride
from cascata.session import fresh_folder
from cascata.sources.files import ingestion_date_from_path, kind_from_path, load_table, scan_dated_lake
from cascata.sources.sinks import complete_folders, envelope_batches, land_raw, write_partitioned

# Local credit fields in file order: raw name → (trusted name, type).
LOCAL_FIELDS = [
    ("id", "id", "string"),
    ("titulo_pincipal", "title", "string"),
    ("titulo_original", "original_title", "string"),
    ("ano_lancamento", "release_year", "int"),
    ("ano_termino", "end_year", "int"),
    ("tempo_minutos", "minute_duration", "int"),
    ("genero", "genre", "array"),
    ("nota_media", "vote_average", "float"),
    ("numero_votos", "vote_count", "int"),
    ("genero_artista", "artist_genre", "gender"),
    ("personagem", "character", "string"),
    ("nome_artista", "artist_name", "string"),
    ("ano_nascimento", "birth_year", "int"),
    ("ano_falecimento", "death_year", "int"),
    ("profissao", "occupation", "array"),
    ("titulos_mais_conhecidos", "most_known_titles", "array"),
]
LOCAL_RAW_COLUMNS = [raw for raw, _, _ in LOCAL_FIELDS]

# Performer gender as delivered → trusted code.
ARTIST_GENDER_CODES = {"actor": "M", "actress": "F"}

# Plain integers and plain decimals, as delivered text.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# A landed API detail envelope: page range, record count and the records.
DETAIL_ENVELOPE_SCHEMA = (
    "start_page int, end_page int, registry_count int, results array<struct<"
    "id:bigint, imdb_id:string, title:string, original_title:string, name:string, original_name:string, "
    "release_date:string, first_air_date:string, last_air_date:string, genres:array<struct<id:int, name:string>>, "
    "origin_country:array<string>, original_language:string, overview:string, popularity:double, "
    "vote_average:double, vote_count:int, runtime:int, budget:bigint, revenue:bigint, adult:boolean, "
    "number_of_seasons:int, credits:struct<"
    "cast:array<struct<id:bigint, name:string, gender:int, popularity:double, character:string, order:int>>, "
    "crew:array<struct<id:bigint, name:string, gender:int, popularity:double, job:string, department:string, credit_id:string>>>>>"
)

# API genre lookup kinds: the lake's 'series' are the lookup's 'tv'.
GENRE_LOOKUP_KIND = {"movie": "movie", "series": "tv"}


def _typed(col: Column, kind: str) -> Column:
    clean = null_if_token(col, NULL_TOKENS)
    if kind == "string":
        return clean
    if kind == "int":
        return F.when(clean.rlike(INTEGER_PATTERN), clean.try_cast("int"))
    if kind == "float":
        return F.when(clean.rlike(DECIMAL_PATTERN), clean.try_cast("float"))
    if kind == "array":
        return F.split(clean, ",")
    if kind == "gender":
        return recode_expr(clean, ARTIST_GENDER_CODES)
    raise ValueError(kind)


def trust_local_titles(raw: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Type, rename and recode delivered local credit rows (``.csv`` files only).

    One output row per input row; repeated lines stay.  Bad numbers become
    NULL, list fields split on commas, text is kept exactly.
    """
    path = F.col(path_col)
    rows = raw.filter(path.endswith(".csv"))
    cols = [_typed(F.col(src), kind).alias(target) for src, target, kind in LOCAL_FIELDS]
    return rows.select(
        *cols,
        kind_from_path(path).alias("kind"),
        ingestion_date_from_path(path).alias("ingestion_date"),
    )


def _json_records(files: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per result element of the ``.json`` envelopes, with file columns."""
    json_files = files.filter(F.col("file_path").endswith(".json"))
    base = [
        "file_path",
        "landed_at",
        kind_from_path(F.col("file_path")).alias("kind"),
        ingestion_date_from_path(F.col("file_path")).alias("ingestion_date"),
    ]
    if with_position:
        return json_files.select(*base, F.posexplode("results").alias("position", "r"))
    return json_files.select(*base, F.explode("results").alias("r"))


def utc_wall_clock(df: DataFrame, col: str) -> Column:
    """A timestamp column as UTC wall-clock time (``timestamp_ntz``), whatever the session zone.

    Zone-less input is kept as it is; a zoned timestamp is rendered in UTC.
    """
    if dict(df.dtypes)[col] == "timestamp_ntz":
        return F.col(col)
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(col).cast("timestamp_ntz"))


def _iso_date(text: Column) -> Column:
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def genre_name_maps(genres: DataFrame) -> dict[str, Column]:
    """One ``map<int,string>`` per lake kind, each evaluated once as a scalar subquery.

    The lookup is a small fixed table (a few dozen rows per kind), so the
    map travels with the plan instead of joining every record.
    """
    maps = {}
    for kind, lookup_kind in GENRE_LOOKUP_KIND.items():
        entries = genres.filter(F.col("kind") == lookup_kind).select("genre_id", "name").distinct()
        maps[kind] = entries.agg(
            F.map_from_entries(F.collect_list(F.struct("genre_id", "name")))
        ).scalar()
    return maps


def trust_api_listings(listing_files: DataFrame, genres: DataFrame) -> DataFrame:
    """Flatten listing envelopes; decode genre ids to names per kind; drop image fields."""
    recs = _json_records(listing_files)
    maps = genre_name_maps(genres)
    lookup = F.when(F.col("kind") == "movie", maps["movie"]).when(F.col("kind") == "series", maps["series"])
    r = F.col("r")
    return recs.withColumn("__genre_map", lookup).select(
        "kind",
        r["id"].alias("id"),
        F.coalesce(r["title"], r["name"]).alias("title"),
        F.coalesce(r["original_title"], r["original_name"]).alias("original_title"),
        _iso_date(F.coalesce(F.nullif(r["release_date"], F.lit("")), r["first_air_date"])).alias("release_date"),
        F.transform(r["genre_ids"], lambda g: F.try_element_at(F.col("__genre_map"), g)).alias("genres"),
        r["original_language"].alias("original_language"),
        r["popularity"].alias("popularity"),
        r["vote_average"].alias("vote_average"),
        r["vote_count"].alias("vote_count"),
        r["adult"].alias("adult"),
        F.when(F.col("kind") == "movie", r["video"]).alias("video"),
        r["origin_country"].alias("origin_country"),
        "ingestion_date",
    )


def trust_api_details(detail_files: DataFrame) -> DataFrame:
    """Flatten detail envelopes into typed title records with their nested credits.

    Series names map onto the film columns (``name`` → ``title``,
    ``first_air_date`` → ``release_date``, ``last_air_date`` → ``end_date``);
    genre structs become their names.  One row per record; repeats stay.
    """
    recs = _json_records(detail_files, with_position=True)
    r = F.col("r")
    return recs.select(
        "kind",
        r["id"].alias("id"),
        r["imdb_id"].alias("imdb_id"),
        F.coalesce(r["title"], r["name"]).alias("title"),
        F.coalesce(r["original_title"], r["original_name"]).alias("original_title"),
        _iso_date(F.coalesce(F.nullif(r["release_date"], F.lit("")), r["first_air_date"])).alias("release_date"),
        _iso_date(r["last_air_date"]).alias("end_date"),
        F.transform(r["genres"], lambda g: g["name"]).alias("genres"),
        r["origin_country"].alias("origin_country"),
        r["original_language"].alias("original_language"),
        r["popularity"].alias("popularity"),
        r["vote_average"].alias("vote_average"),
        r["vote_count"].alias("vote_count"),
        r["runtime"].alias("runtime"),
        r["budget"].alias("budget"),
        r["revenue"].alias("revenue"),
        r["adult"].alias("adult"),
        r["number_of_seasons"].alias("number_of_seasons"),
        r["credits"].alias("credits"),
        "ingestion_date",
        "landed_at",
        "file_path",
        "position",
    )


# ---------------------------------------------------------------------------
# Lake queries
# ---------------------------------------------------------------------------


def latest_per_title(records: DataFrame, value: Column) -> DataFrame:
    """Per (kind, id): ``value`` from the latest-landed file, then largest path, then last position."""
    order = F.struct("landed_at", "file_path", "position")
    return records.groupBy("kind", F.col("r.id").alias("id")).agg(F.max_by(value, order).alias("latest"))


def api_detail_hydration(listing_files: DataFrame, detail_files: DataFrame) -> DataFrame:
    """Every listed title with its landed detail: found flag, latest file, copies.

    Details are aggregated per (kind, id) before the join, so one row per
    title crosses the shuffle whatever the number of copies.
    """
    listed = _json_records(listing_files).select("kind", F.col("r.id").alias("id")).distinct()
    details = _json_records(detail_files).groupBy("kind", F.col("r.id").alias("id")).agg(
        F.max_by("file_path", F.struct("landed_at", "file_path")).alias("detail_file"),
        F.count(F.lit(1)).alias("detail_copies"),
    )
    joined = listed.join(details, ["kind", "id"], "left")
    return joined.select(
        "kind",
        "id",
        F.col("detail_copies").isNotNull().alias("detail_found"),
        "detail_file",
        F.coalesce("detail_copies", F.lit(0).cast("bigint")).alias("detail_copies"),
    )


def animation_catalogue(listing_files: DataFrame, until: dt.date = dt.date(2024, 7, 1), genre_id: int = 16, min_votes: int = 10) -> DataFrame:
    """Listed animation titles: genre 16, not adult, not video, enough votes, released by ``until``.

    Each title is judged on its latest listing record; rows are numbered
    newest first.
    """
    recs = _json_records(listing_files, with_position=True)
    latest = latest_per_title(recs, F.col("r")).select("kind", "latest.*")
    release = _iso_date(F.when(F.col("kind") == "movie", F.col("release_date")).otherwise(F.col("first_air_date")))
    kept = latest.withColumn("release_date", release).filter(
        F.array_contains("genre_ids", genre_id)
        & ~F.coalesce(F.col("adult"), F.lit(False))
        & ~F.coalesce(F.col("video"), F.lit(False))
        & (F.col("vote_count") >= F.lit(min_votes))
        & F.col("release_date").isNotNull()
        & (F.col("release_date") <= F.lit(until))
    ).select(
        "kind",
        "id",
        F.coalesce("title", "name").alias("title"),
        "release_date",
        "vote_count",
        "popularity",
    )
    numbered = assign_dense_ids(kept, [F.desc("release_date"), F.asc("kind"), F.asc("id")], out="position")
    return numbered.select("position", "kind", "id", "title", "release_date", "vote_count", "popularity")


def lake_ingestion_day_counts(local: DataFrame, detail_files: DataFrame, listing_files: DataFrame) -> DataFrame:
    """Delivered files and records per source, kind and ingestion date."""
    path = F.col("source_file")
    local_counts = local.filter(path.endswith(".csv")).groupBy(
        kind_from_path(path).alias("kind"), ingestion_date_from_path(path).alias("ingestion_date")
    ).agg(F.count_distinct(path).alias("files"), F.count(F.lit(1)).alias("records")).withColumn(
        "source", F.lit("local")
    )

    def api_counts(files: DataFrame, source: str) -> DataFrame:
        fp = F.col("file_path")
        return files.filter(fp.endswith(".json")).groupBy(
            kind_from_path(fp).alias("kind"), ingestion_date_from_path(fp).alias("ingestion_date")
        ).agg(
            F.count_distinct(fp).alias("files"), F.sum(F.size("results.id")).cast("bigint").alias("records")
        ).withColumn("source", F.lit(source))

    cols = ["source", "kind", "ingestion_date", "files", "records"]
    return (
        local_counts.select(*cols)
        .unionByName(api_counts(detail_files, "api_details").select(*cols))
        .unionByName(api_counts(listing_files, "api_listings").select(*cols))
    )


def current_titles(detail_files: DataFrame) -> DataFrame:
    """One current record per API title: the latest-landed version wins."""
    recs = _json_records(detail_files, with_position=True)
    r = F.col("r")
    record = F.struct(
        r["imdb_id"].alias("imdb_id"),
        F.coalesce(r["title"], r["name"]).alias("title"),
        _iso_date(F.coalesce(F.nullif(r["release_date"], F.lit("")), r["first_air_date"])).alias("release_date"),
        r["popularity"].alias("popularity"),
        r["vote_average"].alias("vote_average"),
        r["vote_count"].alias("vote_count"),
        r["budget"].alias("budget"),
        r["revenue"].alias("revenue"),
        F.col("ingestion_date").alias("ingestion_date"),
        utc_wall_clock(recs, "landed_at").alias("landed_at"),
        F.col("file_path").alias("file_path"),
        F.col("position").alias("position"),
    )
    return recs.select("kind", r["id"].alias("id"), record.alias("rec")).select("kind", "id", "rec.*")


CURRENT_TITLE_COLUMNS = [
    "kind", "id", "imdb_id", "title", "release_date", "popularity", "vote_average", "vote_count",
    "budget", "revenue", "ingestion_date", "landed_at",
]


def merge_current_titles(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert title versions by (kind, id): the latest (landed_at, file_path, position) wins.

    The choice is an ordering, not an arrival rule, so re-applying the same
    files changes nothing and files may be applied in any order.
    """
    both = updates if existing is None else existing.unionByName(updates)
    order = F.struct("landed_at", "file_path", "position")
    fields = [c for c in both.columns if c not in ("kind", "id")]
    latest = both.groupBy("kind", "id").agg(F.max_by(F.struct(*fields), order).alias("rec"))
    return latest.select("kind", "id", "rec.*")


def vote_grade_bands(trusted_local: DataFrame) -> DataFrame:
    """Letter grade from each title's largest mean rating (0-10); out-of-range flagged."""
    per_title = trusted_local.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("vote_average").alias("vote_average")
    )
    v = F.col("vote_average")
    grade = F.when(v.isNull(), F.lit(None).cast("string")).when((v < 0) | (v > 10), F.lit("nota inválida"))
    # Letter bands, best first: a grade applies above its lower edge.
    for edge, label in [(9, "A"), (8, "A-"), (7, "B"), (6, "B-"), (5, "C"), (4, "C-"), (3, "D"), (2, "D-"), (1, "E")]:
        grade = grade.when(v > F.lit(edge), F.lit(label))
    return per_title.withColumn("grade", grade.otherwise(F.lit("E-")))


TRUSTED_LOCAL_COLUMNS = [target for _, target, _ in LOCAL_FIELDS] + ["kind", "ingestion_date"]


def credits_stride_sample(trusted_local: DataFrame, step: int = 100) -> DataFrame:
    """Every ``step``-th trusted credit row in ascending order of all columns."""
    kept = sample_stride(trusted_local, list(TRUSTED_LOCAL_COLUMNS), step)
    return kept.select("row_number", "id", "artist_name", "character", "ingestion_date")


def person_names(trusted_local: DataFrame, trusted_details: DataFrame) -> DataFrame:
    """Every credited person name of both sources (exact text, NULL dropped, repeats kept)."""
    local = trusted_local.select(F.col("artist_name").alias("name"))
    credits = trusted_details.select(
        F.explode(
            F.concat(
                F.coalesce(F.col("credits.cast.name"), F.array().cast("array<string>")),
                F.coalesce(F.col("credits.crew.name"), F.array().cast("array<string>")),
            )
        ).alias("name")
    )
    return local.unionByName(credits).filter(F.col("name").isNotNull())


def artist_pseudonyms(trusted_local: DataFrame, trusted_details: DataFrame) -> DataFrame:
    """SHA-1 digest of every distinct person name (repeatable and guessable, not anonymous)."""
    names = person_names(trusted_local, trusted_details).distinct()
    return names.select("name", F.sha1(F.encode("name", "UTF-8")).alias("name_digest"))


def people_surrogate_ids(trusted_local: DataFrame, trusted_details: DataFrame, check: bool = True) -> DataFrame:
    """Stable 64-bit key per lower-cased person name; fails on a key collision."""
    names = person_names(trusted_local, trusted_details).select(F.lower("name").alias("person_name")).distinct()
    keyed = names.withColumn("person_key", md5_key("person_name"))
    if check:
        assert_unique(keyed, ["person_key"], "person_key")
    return keyed


def dense_title_ids(trusted_local: DataFrame) -> DataFrame:
    """Distinct local title ids numbered 1..N in binary order, without gaps."""
    ids = trusted_local.filter(F.col("id").isNotNull()).select("id").distinct()
    return assign_dense_ids(ids, ["id"], out="title_seq").select("title_seq", "id")


def known_for_animation_share(trusted_local: DataFrame, genre: str = "Animation") -> DataFrame:
    """Per performer: best-known titles, how many are resolvable, how many are animations."""
    artists = trusted_local.filter(F.col("artist_name").isNotNull()).select("artist_name").distinct()
    known = trusted_local.filter(F.col("artist_name").isNotNull()).select(
        "artist_name", F.explode("most_known_titles").alias("title_id")
    ).filter(F.col("title_id").isNotNull()).distinct()
    titles = trusted_local.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("title_id")).agg(
        F.max(F.coalesce(F.array_contains("genre", genre), F.lit(False))).alias("is_animation")
    )
    per_artist = known.join(titles, "title_id", "left").groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("known_titles"),
        F.count("is_animation").alias("resolved"),
        F.count_if(F.coalesce("is_animation", F.lit(False))).alias("animation"),
    )
    out = artists.join(per_artist, "artist_name", "left").select(
        "artist_name",
        F.coalesce("known_titles", F.lit(0).cast("bigint")).alias("known_titles"),
        F.coalesce("resolved", F.lit(0).cast("bigint")).alias("resolved"),
        F.coalesce("animation", F.lit(0).cast("bigint")).alias("animation"),
    )
    return out.withColumn("share", F.try_divide(F.col("animation").cast("double"), F.nullif("resolved", F.lit(0))))


def animation_reception_by_decade(trusted_local: DataFrame) -> DataFrame:
    """Ratings, votes and share of family titles per decade, for animations and for other titles.

    Credits are reduced to one row per title first; a title without any genre is left out.
    """
    titles = trusted_local.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.array_contains("genre", "Animation")).alias("animation"),
        F.max(F.array_contains("genre", "Family")).alias("family"),
        F.min("release_year").alias("release_year"),
        F.min("vote_average").cast("double").alias("vote_average"),
        F.min("vote_count").alias("vote_count"),
    )
    known = titles.filter(F.col("animation").isNotNull())
    return known.groupBy(decade_expr(F.col("release_year")).alias("decade"), "animation").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("vote_average").alias("mean_rating"),
        F.avg("vote_count").alias("mean_votes"),
        F.avg(F.col("family").cast("int")).alias("family_share"),
    )


def title_sample(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable sample of titles: each kept with probability ``fraction``, decided by (kind, id, seed)."""
    kept = current.filter(key_hash_fraction(["kind", "id"], seed) < F.lit(fraction))
    return kept.select("kind", "id", "title", "vote_count")


def listing_rebatch(listing_pages: DataFrame, group: int = 5) -> DataFrame:
    """Pack fetched listing pages into envelopes of ``group`` pages per kind.

    A page that was fetched more than once counts as fetched last.
    """
    latest = listing_pages.groupBy("kind", "page").agg(F.max_by("results", "fetched_at").alias("results"))
    return envelope_batches(latest, group)


# ---------------------------------------------------------------------------
# Jobs over the delivered files themselves
# ---------------------------------------------------------------------------


def delivered_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every line of the ``.csv`` deliveries in the dated folders below ``raw_root``, as text, in one scan."""
    schema = ", ".join(f"{name} string" for name in LOCAL_RAW_COLUMNS)
    return scan_dated_lake(spark, raw_root, "csv", schema, extension="csv", header="true", sep="|", quote='"', escape='"')


def trust_delivered_files(spark: SparkSession, raw_root: str, out: str) -> DataFrame:
    """Build the trusted local table at ``out`` from the delivered files; read it back."""
    return _stored_by_kind(trust_local_titles(delivered_lines(spark, raw_root)), out)


def lost_values() -> Column:
    """Fields of a delivered line whose value typing turns into NULL, as (column_name, value) pairs."""
    found = []
    for name, _, kind in LOCAL_FIELDS:
        if kind in ("int", "float", "gender"):
            value = null_if_token(F.col(name), NULL_TOKENS)
            pair = F.struct(F.lit(name).alias("column_name"), value.alias("value"))
            found.append(F.when(value.isNotNull() & _typed(F.col(name), kind).isNull(), pair))
    return F.array_compact(F.array(*found))


def quarantine_lost_values(spark: SparkSession, raw_root: str, out: str) -> DataFrame:
    """Store the delivered lines that typing would damage, whole, and count each bad value per file.

    ``source_file`` is the path below ``raw_root``.  The counts are taken from the stored lines.
    """
    below = F.substring_index("source_file", f"{urlparse(raw_root).path.rstrip('/')}/", -1)
    lines = delivered_lines(spark, raw_root).select(
        below.alias("source_file"),
        kind_from_path(F.col("source_file")).alias("kind"),
        *LOCAL_RAW_COLUMNS,
        lost_values().alias("lost"),
        "ingestion_date",
    )
    write_partitioned(lines.filter(F.size("lost") > 0), out, "ingestion_date")
    stored = spark.read.schema(lines.schema).parquet(out)
    return stored.select("source_file", "kind", "ingestion_date", F.inline("lost")).groupBy(
        "source_file", "kind", "ingestion_date", "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------------
# Runners over a table root
# ---------------------------------------------------------------------------


def trusted_local_table(spark: SparkSession, root: str) -> DataFrame:
    return trust_local_titles(load_table(spark, root, "local_credits"))


def trusted_details_table(spark: SparkSession, root: str) -> DataFrame:
    return trust_api_details(load_table(spark, root, "api_detail_files"))


def _stored_by_kind(trusted: DataFrame, out: str) -> DataFrame:
    """Store a trusted table in one pass, a folder per kind with a folder per ingestion date; read it back.

    Each ``kind=...`` folder is a table of its own.  The declared schema also
    serves a lake that has one kind only, or none.
    """
    write_partitioned(trusted, out, ["kind", "ingestion_date"])
    return trusted.sparkSession.read.schema(trusted.schema).parquet(out).select(*trusted.columns)


def local_credits_trusted_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write movies and series as separate trusted tables by ingestion date; read both back."""
    stored = _stored_by_kind(trusted_local_table(spark, root), out or fresh_folder(spark, "trusted_local"))
    return stored.select(*TRUSTED_LOCAL_COLUMNS)


def api_listings_trusted_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write trusted listings per kind, partitioned by ingestion date; read them back."""
    trusted = trust_api_listings(load_table(spark, root, "api_listing_files"), load_table(spark, root, "api_genres"))
    return _stored_by_kind(trusted, out or fresh_folder(spark, "trusted_listings"))


def api_details_trusted_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write trusted detail records per kind, partitioned by ingestion date; read them back."""
    trusted = trusted_details_table(spark, root).drop("file_path", "position")
    return _stored_by_kind(trusted, out or fresh_folder(spark, "trusted_details"))


def api_detail_hydration_job(spark: SparkSession, root: str) -> DataFrame:
    return api_detail_hydration(load_table(spark, root, "api_listing_files"), load_table(spark, root, "api_detail_files"))


def animation_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    return animation_catalogue(load_table(spark, root, "api_listing_files"))


def lake_ingestion_day_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return lake_ingestion_day_counts(
        load_table(spark, root, "local_credits"),
        load_table(spark, root, "api_detail_files"),
        load_table(spark, root, "api_listing_files"),
    )


def api_titles_current_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert detail files into the stored current-titles table at ``table``.

    The table is a row of snapshots; a run merges its files into the newest
    complete one and stores the next, so readers never see half a table.
    """
    table = table or fresh_folder(spark, "current_titles")
    done = [int(p.rsplit("=", 1)[1]) for p in complete_folders(spark, table) if "/snapshot=" in p]
    newest = max(done, default=-1)
    updates = current_titles(load_table(spark, root, "api_detail_files"))
    # A snapshot that an earlier version stored may lack a column.
    before = conform_schema(spark.read.parquet(f"{table}/snapshot={newest:06d}"), updates.schema) if done else None
    merged = merge_current_titles(before, updates)
    path = f"{table}/snapshot={newest + 1:06d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*CURRENT_TITLE_COLUMNS)


def animation_reception_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return animation_reception_by_decade(trusted_local_table(spark, root))


def vote_grade_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return vote_grade_bands(trusted_local_table(spark, root))


def credits_stride_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return credits_stride_sample(trusted_local_table(spark, root))


def artist_pseudonyms_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_pseudonyms(trusted_local_table(spark, root), trusted_details_table(spark, root))


def people_surrogate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return people_surrogate_ids(trusted_local_table(spark, root), trusted_details_table(spark, root))


def dense_title_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return dense_title_ids(trusted_local_table(spark, root))


def known_for_animation_share_job(spark: SparkSession, root: str) -> DataFrame:
    return known_for_animation_share(trusted_local_table(spark, root))


def title_sample_job(spark: SparkSession, root: str) -> DataFrame:
    current = merge_current_titles(None, current_titles(load_table(spark, root, "api_detail_files")))
    return title_sample(current)


def listing_rebatch_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-pack listing pages into five-page envelopes, write them as JSON, read them back."""
    out = out or fresh_folder(spark, "listing_batches")
    envelopes = listing_rebatch(load_table(spark, root, "api_listing_pages"))
    envelopes.write.mode("overwrite").partitionBy("kind").json(out)
    return spark.read.schema(envelopes.schema).json(out).select(*envelopes.columns)


def raw_landing_once_job(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Land the sales deliveries in the dated raw folder of the latest snapshot, twice.

    Only the first attempt writes; the second finds the complete copy and
    skips.  Returns one row per attempt: path, whether it wrote, and the rows
    then present in the folder.
    """
    into = into or fresh_folder(spark, "landing")
    sales = load_table(spark, root, "sales_daily")
    latest = sales.agg(F.max(F.regexp_extract("source_file", r"(\d{8})\.csv$", 1))).first()[0]
    day = dt.datetime.strptime(latest, "%Y%m%d").date()
    attempts = []
    for attempt in (1, 2):
        path, written = land_raw(sales, into, "sales", "parquet", "daily", day)
        attempts.append((attempt, path, written))
    report = spark.createDataFrame(attempts, "attempt int, path string, written boolean")
    rows = spark.read.parquet(attempts[0][1]).agg(F.count(F.lit(1)))
    return report.withColumn("rows", rows.scalar())


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over views named like the raw tables
# ---------------------------------------------------------------------------


def _sql_field(raw: str, kind: str) -> str:
    clean = f"CASE WHEN {raw} IN ('\\N', '') THEN NULL ELSE {raw} END"
    if kind == "string":
        return clean
    if kind == "int":
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END"
    if kind == "float":
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({raw} AS FLOAT) END"
    if kind == "array":
        return f"string_split({clean}, ',')"
    return f"CASE {raw} WHEN 'actor' THEN 'M' WHEN 'actress' THEN 'F' END"


_SQL_KIND = "CASE WHEN {p} LIKE '%/movies/%' THEN 'movie' WHEN {p} LIKE '%/series/%' THEN 'series' END"
_SQL_DAY = "try_strptime(regexp_extract({p}, '/(\\d{{4}}/\\d{{2}}/\\d{{2}})/[^/]*$', 1), '%Y/%m/%d')::DATE"

TRUSTED_LOCAL_SQL = (
    "SELECT "
    + ", ".join(f"{_sql_field(raw, kind)} AS \"{target}\"" for raw, target, kind in LOCAL_FIELDS)
    + f", {_SQL_KIND.format(p='source_file')} AS kind, {_SQL_DAY.format(p='source_file')} AS ingestion_date"
    + " FROM local_credits WHERE source_file LIKE '%.csv'"
)

LOCAL_CREDITS_TRUSTED_SQL = TRUSTED_LOCAL_SQL


def sql_records(table: str) -> str:
    return (
        f"SELECT file_path, landed_at, {_SQL_KIND.format(p='file_path')} AS kind, "
        f"{_SQL_DAY.format(p='file_path')} AS ingestion_date, "
        f"unnest(results) AS r, unnest(range(len(results))) AS pos FROM {table} WHERE file_path LIKE '%.json'"
    )


API_DETAIL_HYDRATION_SQL = f"""
WITH l AS (SELECT DISTINCT kind, r.id AS id FROM ({sql_records('api_listing_files')})),
d AS (SELECT kind, r.id AS id, file_path, landed_at FROM ({sql_records('api_detail_files')})),
c AS (SELECT kind, id, count(*) AS n FROM d GROUP BY ALL),
t AS (SELECT kind, id, file_path FROM d
      QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY landed_at DESC, file_path DESC) = 1)
SELECT l.kind, l.id, c.n IS NOT NULL AS detail_found, t.file_path AS detail_file, coalesce(c.n, 0) AS detail_copies
FROM l LEFT JOIN c ON l.kind = c.kind AND l.id = c.id LEFT JOIN t ON l.kind = t.kind AND l.id = t.id"""

ANIMATION_CATALOGUE_SQL = f"""
WITH lt AS (SELECT * FROM ({sql_records('api_listing_files')})
            QUALIFY row_number() OVER (PARTITION BY kind, r.id ORDER BY landed_at DESC, file_path DESC, pos DESC) = 1),
k AS (SELECT kind, r.id AS id, coalesce(r.title, r.name) AS title,
             try_strptime(nullif(CASE WHEN kind = 'movie' THEN r.release_date ELSE r.first_air_date END, ''), '%Y-%m-%d')::DATE AS release_date,
             r.vote_count AS vote_count, r.popularity AS popularity, r.genre_ids AS genre_ids, r.adult AS adult, r.video AS video
      FROM lt)
SELECT row_number() OVER (ORDER BY release_date DESC, kind, id) AS position, kind, id, title, release_date, vote_count, popularity
FROM k WHERE list_contains(genre_ids, 16) AND NOT coalesce(adult, false) AND NOT coalesce(video, false)
  AND vote_count >= 10 AND release_date IS NOT NULL AND release_date <= DATE '2024-07-01'"""

LAKE_INGESTION_DAY_COUNTS_SQL = f"""
SELECT 'local' AS source, {_SQL_KIND.format(p='source_file')} AS kind, {_SQL_DAY.format(p='source_file')} AS ingestion_date,
       count(DISTINCT source_file) AS files, count(*) AS records
FROM local_credits WHERE source_file LIKE '%.csv' GROUP BY ALL
UNION ALL
SELECT 'api_details', {_SQL_KIND.format(p='file_path')}, {_SQL_DAY.format(p='file_path')},
       count(DISTINCT file_path), sum(len(results))::BIGINT
FROM api_detail_files WHERE file_path LIKE '%.json' GROUP BY ALL
UNION ALL
SELECT 'api_listings', {_SQL_KIND.format(p='file_path')}, {_SQL_DAY.format(p='file_path')},
       count(DISTINCT file_path), sum(len(results))::BIGINT
FROM api_listing_files WHERE file_path LIKE '%.json' GROUP BY ALL"""

API_TITLES_CURRENT_SQL = f"""
WITH lt AS (SELECT * FROM ({sql_records('api_detail_files')})
            QUALIFY row_number() OVER (PARTITION BY kind, r.id ORDER BY landed_at DESC, file_path DESC, pos DESC) = 1)
SELECT kind, r.id AS id, r.imdb_id AS imdb_id, coalesce(r.title, r.name) AS title,
       try_strptime(coalesce(nullif(r.release_date, ''), nullif(r.first_air_date, '')), '%Y-%m-%d')::DATE AS release_date,
       r.popularity AS popularity, r.vote_average AS vote_average, r.vote_count AS vote_count,
       r.budget AS budget, r.revenue AS revenue, ingestion_date, landed_at
FROM lt"""

VOTE_GRADE_BANDS_SQL = f"""
WITH t AS ({TRUSTED_LOCAL_SQL}),
v AS (SELECT id, max(vote_average) AS vote_average FROM t WHERE id IS NOT NULL GROUP BY id)
SELECT id, vote_average,
  CASE WHEN vote_average IS NULL THEN NULL
       WHEN vote_average < 0 OR vote_average > 10 THEN 'nota inválida'
       WHEN vote_average > 9 THEN 'A' WHEN vote_average > 8 THEN 'A-' WHEN vote_average > 7 THEN 'B'
       WHEN vote_average > 6 THEN 'B-' WHEN vote_average > 5 THEN 'C' WHEN vote_average > 4 THEN 'C-'
       WHEN vote_average > 3 THEN 'D' WHEN vote_average > 2 THEN 'D-' WHEN vote_average > 1 THEN 'E'
       ELSE 'E-' END AS grade
FROM v"""

ANIMATION_RECEPTION_BY_DECADE_SQL = f"""
WITH t AS (
  SELECT id, bool_or(list_contains(genre, 'Animation')) AS animation, bool_or(list_contains(genre, 'Family')) AS family,
         min(release_year) AS y, CAST(min(vote_average) AS DOUBLE) AS rating, min(vote_count) AS votes
  FROM ({TRUSTED_LOCAL_SQL}) WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(floor(y / 10) * 10 AS INTEGER) AS decade, animation, count(*) AS titles, avg(rating) AS mean_rating,
       avg(votes) AS mean_votes, avg(CAST(family AS INTEGER)) AS family_share
FROM t WHERE animation IS NOT NULL GROUP BY 1, 2"""

_SQL_NAMES = f"""
names AS (
  SELECT artist_name AS name FROM ({TRUSTED_LOCAL_SQL})
  UNION ALL SELECT unnest(r.credits."cast").name FROM ({sql_records('api_detail_files')})
  UNION ALL SELECT unnest(r.credits.crew).name FROM ({sql_records('api_detail_files')})
)"""

ARTIST_PSEUDONYMS_SQL = f"""
WITH {_SQL_NAMES}
SELECT DISTINCT name, sha1(name) AS name_digest FROM names WHERE name IS NOT NULL"""

PEOPLE_SURROGATE_IDS_SQL = f"""
WITH {_SQL_NAMES},
n AS (SELECT DISTINCT lower(name) AS person_name FROM names WHERE name IS NOT NULL)
SELECT person_name, ('0x' || substr(md5(to_json([person_name])), 1, 15))::BIGINT AS person_key FROM n"""

DENSE_TITLE_IDS_SQL = f"""
WITH t AS ({TRUSTED_LOCAL_SQL}),
i AS (SELECT DISTINCT id FROM t WHERE id IS NOT NULL)
SELECT row_number() OVER (ORDER BY id) AS title_seq, id FROM i"""

KNOWN_FOR_ANIMATION_SHARE_SQL = f"""
WITH t AS ({TRUSTED_LOCAL_SQL}),
a AS (SELECT DISTINCT artist_name FROM t WHERE artist_name IS NOT NULL),
k AS (SELECT DISTINCT artist_name, tid FROM (SELECT artist_name, unnest(most_known_titles) AS tid FROM t WHERE artist_name IS NOT NULL) WHERE tid IS NOT NULL),
ti AS (SELECT id, bool_or(coalesce(list_contains(genre, 'Animation'), false)) AS anim FROM t WHERE id IS NOT NULL GROUP BY id),
s AS (SELECT k.artist_name, count(*) AS known, count(ti.id) AS resolved, count(*) FILTER (WHERE ti.anim) AS animation
      FROM k LEFT JOIN ti ON k.tid = ti.id GROUP BY 1)
SELECT a.artist_name, coalesce(known, 0) AS known_titles, coalesce(resolved, 0) AS resolved,
       coalesce(animation, 0) AS animation,
       CASE WHEN coalesce(resolved, 0) > 0 THEN animation / resolved END AS share
FROM a LEFT JOIN s USING (artist_name)"""

API_LISTINGS_TRUSTED_SQL = f"""
WITH rec AS ({sql_records('api_listing_files')}),
g AS (SELECT kind, map_from_entries(list(struct_pack(k := genre_id, v := name))) AS m
      FROM (SELECT DISTINCT kind, genre_id, name FROM api_genres) GROUP BY kind)
SELECT rec.kind, r.id AS id, coalesce(r.title, r.name) AS title, coalesce(r.original_title, r.original_name) AS original_title,
       try_strptime(coalesce(nullif(r.release_date, ''), nullif(r.first_air_date, '')), '%Y-%m-%d')::DATE AS release_date,
       list_transform(r.genre_ids, lambda x: g.m[x]) AS genres, r.original_language AS original_language,
       r.popularity AS popularity, r.vote_average AS vote_average, r.vote_count AS vote_count, r.adult AS adult,
       CASE WHEN rec.kind = 'movie' THEN r.video END AS video, r.origin_country AS origin_country, ingestion_date
FROM rec LEFT JOIN g ON g.kind = CASE rec.kind WHEN 'movie' THEN 'movie' WHEN 'series' THEN 'tv' END"""

CREDITS_STRIDE_SAMPLE_SQL = f"""
WITH t AS ({TRUSTED_LOCAL_SQL}),
n AS (SELECT row_number() OVER (ORDER BY {", ".join(f'"{c}" NULLS FIRST' for c in TRUSTED_LOCAL_COLUMNS)}) AS row_number, * FROM t)
SELECT row_number, id, artist_name, "character", ingestion_date FROM n WHERE (row_number - 1) % 100 = 0"""
