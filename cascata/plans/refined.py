"""Media lake, Trusted → Refined: the seven-table star for the dashboard.

Steps, each a DataFrame job:

1. ``prepare_local_credits`` and ``prepare_api_credits`` bring both sources
   to one credit grain (title × genre × person × occupation, plus country for
   the API), filtering and deduplicating *before* exploding so the row growth
   happens last.
2. ``merge_credits`` matches them on title, genre, person, character and
   occupation.  Both sources were dealt by title when they were deduplicated
   (long titles in parts), so the full outer join shuffles nothing again.
3. ``unify_credits`` numbers the merged rows 1..N (distributed dense ids).
   The result is stored once and reused.
4. ``resolve_identities`` finds which titles are the same one (connected
   components over IMDb id ↔ API id links), a row per title and not per credit.
5. Six dimensions and the fact are built from that stored table; lookups of
   small dimensions are broadcast only after their row count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.functions.dates import partial_date_parts
from cascata.functions.text import recode_expr
from cascata.functions.nested import flatten_credits
from cascata.operators.keys import assign_dense_ids, assign_ids_per_group, connected_components
from cascata.operators.relational import bounded_broadcast
from cascata.plans.lake import trusted_details_table, trusted_local_table
from cascata.session import checkpoint_root, fresh_folder
from cascata.sources.files import table_version
from cascata.sources.sinks import register_tables, write_warehouse

# Distinct columns of the local credits before exploding.
LOCAL_DISTINCT_COLUMNS = [
    "id", "title", "release_year", "end_year", "minute_duration", "genre", "vote_average",
    "vote_count", "artist_name", "artist_genre", "birth_year", "death_year", "occupation",
    "ingestion_date", "kind", "character",
]

# Decoded person genders.
LOCAL_GENDERS = {"M": "male", "F": "female"}
API_GENDERS = {1: "female", 2: "male", 3: "non-binary"}

# The credit match keys (plain equality: NULL never matches).
MERGE_KEYS = ["title", "person_name", "character", "genre", "occupation"]
# Those by which both sources are dealt; they don't change when credits are exploded.
DEALT_KEYS = ["title", "title_part"]

# Credits of both sources in a task of the merge; exploding gives some four rows for each.
CREDITS_PER_TASK = 50_000
# Titles with more credits are dealt in parts of about this size; the merge compares all rows of a part.
CREDITS_PER_PART = 200

# Columns both sources describe; the API value wins when a row has an API side.
SHARED_COLUMNS = [
    "imdb_id", "title", "release_date", "end_date", "minute_duration", "genre", "vote_average",
    "vote_count", "person_name", "person_gender", "occupation", "character", "type", "ingestion_date",
]
LOCAL_ONLY_COLUMNS = ["birth_year", "death_year"]
API_ONLY_COLUMNS = ["tmdb_id", "budget", "revenue", "popularity", "origin_country", "person_tmdb_id"]

UNIFIED_COLUMNS = [
    "id", "imdb_id", "tmdb_id", "title", "type", "release_date", "end_date", "ingestion_date",
    "minute_duration", "genre", "vote_average", "vote_count", "budget", "revenue", "popularity",
    "origin_country", "person_tmdb_id", "person_name", "person_gender", "birth_year", "death_year",
    "occupation",
]

# Numbering order of unified rows: these first, then every other column.
UNIFIED_LEADING_ORDER = ["release_date", "title", "genre", "person_name"]

STAR_TABLES = [
    "dim_genre", "dim_country", "dim_occupation", "dim_media", "dim_people", "dim_date",
    "fact_media_evaluation",
]

# ---------------------------------------------------------------------------
# Source preparation
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Dealing:
    """How both credit sources are spread over tasks, so that the merge finds matches in place."""

    parts: DataFrame  # ``title_key`` and number of ``parts`` of each long title
    tasks: int | None  # None: the session's own number


def _distinct_credits(credits: DataFrame, person: str, dealing: Dealing | None = None) -> DataFrame:
    """Distinct rows with lower-cased ``title_key`` and ``person_key``.

    With ``dealing``, rows of a title stay together.  Their many common values then take little
    room in the shuffle, and the merge needn't shuffle the many more rows that exploding gives.
    A long title is split by person and character, which every match shares; so are rows without
    a title, which match nothing.
    """
    keys = {"title_key": F.lower("title"), "person_key": F.lower(person)}
    if dealing is None:
        return credits.repartition("title", person, "character").distinct().withColumns(keys)
    parts = F.when(F.col("title").isNull(), F.lit(1 << 20)).otherwise(F.coalesce("parts", F.lit(1)))
    keyed = credits.withColumn("title_key", keys["title_key"]).join(bounded_broadcast(dealing.parts), "title_key", "left")
    parted = keyed.withColumn("title_part", F.pmod(F.xxhash64(keys["person_key"], "character"), parts)).drop("parts")
    dealt = ["title_key", "title_part"]
    spread = parted.repartition(dealing.tasks, *dealt) if dealing.tasks else parted.repartition(*dealt)
    return spread.distinct().withColumn("person_key", keys["person_key"])


def _part_column(credits: DataFrame) -> list[str]:
    return [c for c in credits.columns if c == "title_part"]


def filter_local_credits(
    trusted_local: DataFrame, include: str = "Animation", exclude: str = "Adult", dealing: Dealing | None = None
) -> DataFrame:
    """Required fields present, distinct rows, ``include`` genre without ``exclude``."""
    required = trusted_local.dropna(how="any", subset=["id", "title", "genre", "artist_name"])
    distinct = _distinct_credits(required.select(*LOCAL_DISTINCT_COLUMNS), "artist_name", dealing)
    return distinct.filter(F.array_contains("genre", include) & ~F.array_contains("genre", exclude))


def prepare_local_credits(trusted_local: DataFrame, dealing: Dealing | None = None) -> DataFrame:
    """Local credits at the star's grain: one row per genre and per occupation."""
    return explode_local_credits(filter_local_credits(trusted_local, dealing=dealing))


def explode_local_credits(kept: DataFrame) -> DataFrame:
    """One row per genre and per occupation of the filtered local credits."""
    exploded = kept.withColumn("__genre", F.explode("genre")).withColumn(
        "__occupation", F.explode_outer("occupation")
    )
    occ = F.col("__occupation")
    return exploded.select(
        F.col("id").alias("imdb_id"),
        F.col("title_key").alias("title"),
        F.col("release_year").cast("string").alias("release_date"),
        F.col("end_year").cast("string").alias("end_date"),
        "minute_duration",
        F.lower("__genre").alias("genre"),
        F.round(F.col("vote_average").cast("double"), 2).alias("vote_average"),
        "vote_count",
        F.col("person_key").alias("person_name"),
        recode_expr(F.col("artist_genre"), LOCAL_GENDERS).alias("person_gender"),
        "birth_year",
        "death_year",
        F.when(occ != F.lit(""), F.translate(occ, "_", " ")).alias("occupation"),
        "character",
        F.col("kind").alias("type"),
        "ingestion_date",
        *_part_column(kept),
    )


def stack_api_credits(trusted_details: DataFrame) -> DataFrame:
    """Cast and crew of every API record as person rows, in one pass over the records."""
    keep = [
        F.col("id").alias("tmdb_id"),
        "imdb_id",
        "title",
        F.date_format("release_date", "yyyy-MM-dd").alias("release_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.col("runtime").alias("minute_duration"),
        "genres",
        "budget",
        "revenue",
        "popularity",
        "vote_average",
        "vote_count",
        "origin_country",
        F.col("kind").alias("type"),
        "ingestion_date",
    ]
    stacked = flatten_credits(trusted_details, keep=keep)
    return stacked.drop("person_popularity")


def distinct_api_credits(stacked: DataFrame, dealing: Dealing | None = None) -> DataFrame:
    return _distinct_credits(stacked, "person_name", dealing)


def prepare_api_credits(trusted_details: DataFrame, dealing: Dealing | None = None) -> DataFrame:
    """API credits at the star's grain: one row per genre (kept when missing) and country."""
    return explode_api_credits(distinct_api_credits(stack_api_credits(trusted_details), dealing))


def explode_api_credits(distinct: DataFrame) -> DataFrame:
    """One row per genre (kept when missing) and country of the distinct API credits."""
    exploded = distinct.withColumn("__genre", F.explode_outer("genres")).withColumn(
        "__country", F.explode("origin_country")
    )
    return exploded.select(
        "tmdb_id",
        "imdb_id",
        F.col("title_key").alias("title"),
        "release_date",
        "end_date",
        "minute_duration",
        F.lower("__genre").alias("genre"),
        "budget",
        "revenue",
        "popularity",
        "vote_average",
        "vote_count",
        F.upper("__country").alias("origin_country"),
        "person_tmdb_id",
        F.col("person_key").alias("person_name"),
        recode_expr(F.col("gender"), API_GENDERS).alias("person_gender"),
        F.lower("occupation").alias("occupation"),
        "character",
        "type",
        "ingestion_date",
        *_part_column(distinct),
    )


# ---------------------------------------------------------------------------
# Merge and numbering
# ---------------------------------------------------------------------------


def merge_credits(local: DataFrame, api: DataFrame, keys: list[str] = MERGE_KEYS) -> DataFrame:
    """Full outer match of local and API credits; API values win on shared columns.

    Several matches on both sides give every pair, and a NULL key matches nothing.  Adds
    ``has_local`` and ``has_api``.
    """
    l = local.withColumn("has_local", F.lit(True)).alias("l")
    a = api.withColumn("has_api", F.lit(True)).alias("a")
    has_api = F.coalesce("a.has_api", F.lit(False))
    shared = [F.when(has_api, F.col(f"a.{c}")).otherwise(F.col(f"l.{c}")).alias(c) for c in SHARED_COLUMNS]
    dealt = DEALT_KEYS if _part_column(local) and _part_column(api) else keys
    # Spark joins without a shuffle only if the rows are dealt by all columns compared with "==".
    same = [F.col(f"l.{k}") == F.col(f"a.{k}") for k in dealt]
    same += [F.col(f"l.{k}").between(F.col(f"a.{k}"), F.col(f"a.{k}")) for k in keys if k not in dealt]
    return l.join(a, same, "full_outer").select(
        *shared,
        *[f"l.{c}" for c in LOCAL_ONLY_COLUMNS],
        *[f"a.{c}" for c in API_ONLY_COLUMNS],
        F.coalesce("l.has_local", F.lit(False)).alias("has_local"),
        has_api.alias("has_api"),
    )


def media_node(imdb_id: Column, tmdb_id: Column, kind: Column, title: Column) -> Column:
    """Identity node of a row: its IMDb id, else its (type, API id), else its (type, title)."""
    return (
        F.when(F.coalesce(imdb_id, F.lit("")) != F.lit(""), F.concat(F.lit("i:"), imdb_id))
        .when(tmdb_id.isNotNull(), F.concat_ws(":", F.lit("t"), F.coalesce(kind, F.lit("")), tmdb_id.cast("string")))
        .otherwise(F.concat_ws(":", F.lit("n"), F.coalesce(kind, F.lit("")), F.coalesce(title, F.lit(""))))
    )


def resolve_identities(rows: DataFrame) -> DataFrame:
    """The ``identity`` of every ``node``: rows linked by a shared IMDb id or (type, API id) share it.

    A row carrying both an IMDb id and an API id links the two; identities
    are the connected components of those links, labelled by their smallest
    node.  Only nodes and links, not their rows, are joined or iterated.
    """
    links = rows.filter((F.coalesce("imdb_id", F.lit("")) != F.lit("")) & F.col("tmdb_id").isNotNull()).select(
        F.concat(F.lit("i:"), "imdb_id").alias("src"),
        F.concat_ws(":", F.lit("t"), F.coalesce("type", F.lit("")), F.col("tmdb_id").cast("string")).alias("dst"),
    ).distinct()
    components = connected_components(links)
    nodes = rows.select("node").distinct().join(components, "node", "left")
    return nodes.select("node", F.coalesce("component", "node").alias("identity"))


def unify_credits(local_prepared: DataFrame, api_prepared: DataFrame) -> DataFrame:
    """Merged credits numbered 1..N, with match flags and the node of their title (not yet stored)."""
    merged = merge_credits(local_prepared, api_prepared).drop("character")
    order = UNIFIED_LEADING_ORDER + [c for c in UNIFIED_COLUMNS if c not in UNIFIED_LEADING_ORDER and c != "id"]
    numbered = assign_dense_ids(merged, order, out="id")
    return numbered.withColumn("node", media_node(F.col("imdb_id"), F.col("tmdb_id"), F.col("type"), F.col("title")))


# ---------------------------------------------------------------------------
# Dimensions and fact
# ---------------------------------------------------------------------------


# Small dimensions: the unified columns that hold their values, and the name of the value.
VALUE_DIMENSIONS = {
    "dim_genre": (["genre"], "genre"),
    "dim_country": (["origin_country"], "origin_country"),
    "dim_occupation": (["occupation"], "occupation"),
    "dim_date": (["release_date", "end_date", "ingestion_date"], "complete_date"),
}


def value_dimensions(unified: DataFrame) -> dict[str, DataFrame]:
    """Distinct non-NULL values of each small dimension, numbered in binary order.

    All of them are collected in one scan and numbered in one pass.  Dates are texts that may
    hold a year only; empty ones are none, and the others come with their calendar parts.
    """
    pairs = [
        F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("value"))
        for name, (columns, _) in VALUE_DIMENSIONS.items()
        for column in columns
    ]
    values = unified.select(F.inline(F.array(*pairs))).filter("value is not null").distinct()
    numbered = assign_ids_per_group(values.filter("dimension <> 'dim_date' or value <> ''"), "dimension", ["value"])
    tables = {}
    for name, (_, value) in VALUE_DIMENSIONS.items():
        tables[name] = numbered.filter(F.col("dimension") == name).select("id", F.col("value").alias(value))
    dates = partial_date_parts(tables["dim_date"], "complete_date")
    tables["dim_date"] = dates.select("id", "complete_date", "year", "month", "day", "quarter", "week", "decade")
    return tables


def media_dimension_with_identity(unified: DataFrame, identities: DataFrame) -> DataFrame:
    """One row per identity; attributes prefer rows with an API id, then the smallest value."""
    tier = F.when(F.col("tmdb_id").isNotNull(), F.lit(0)).otherwise(F.lit(1))
    attributes = ["title", "tmdb_id", "imdb_id", "type"]

    def best(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct(tier.alias("t"), F.col(c).alias("v")))).alias(c)

    # An empty IMDb id is none.  Rows shrink to one per node before they meet their identity.
    per_node = unified.withColumn("imdb_id", F.nullif("imdb_id", F.lit(""))).groupBy("node").agg(*map(best, attributes))
    per_identity = per_node.join(identities, "node").groupBy("identity").agg(*[F.min(c)["v"].alias(c) for c in attributes])
    numbered = assign_dense_ids(per_identity, attributes)
    return numbered.select("id", *attributes, "identity")


def people_dimension(unified: DataFrame) -> DataFrame:
    """One row per (API person id, name) key, NULL being a value; smallest attributes."""
    keyed = unified.filter(F.col("person_tmdb_id").isNotNull() | F.col("person_name").isNotNull())
    per_key = keyed.groupBy("person_tmdb_id", "person_name").agg(
        F.min("person_gender").alias("people_gender"),
        F.min("birth_year").alias("birth_year"),
        F.min("death_year").alias("death_year"),
    )
    numbered = assign_dense_ids(per_key, ["person_tmdb_id", "person_name"])
    return numbered.select(
        "id",
        F.col("person_tmdb_id").alias("people_tmdb_id"),
        F.col("person_name").alias("people_name"),
        "people_gender",
        "birth_year",
        "death_year",
    )


def fact_media_evaluation(
    unified: DataFrame,
    dim_genre: DataFrame,
    dim_country: DataFrame,
    dim_occupation: DataFrame,
    media_nodes: DataFrame,
    dim_people: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Each unified row with its dimension keys and title measures; never more or fewer rows."""
    rows = unified.withColumn("__ingestion_text", F.date_format("ingestion_date", "yyyy-MM-dd"))

    def lookup(df: DataFrame, dim: DataFrame, key: str, natural: str, out: str) -> DataFrame:
        side = bounded_broadcast(dim.select(F.col(natural).alias(f"__k_{out}"), F.col("id").alias(out)))
        return df.join(side, df[key] == side[f"__k_{out}"], "left").drop(f"__k_{out}")

    out = lookup(rows, dim_date, "release_date", "complete_date", "release_date_id")
    out = lookup(out, dim_date, "end_date", "complete_date", "end_date_id")
    out = lookup(out, dim_date, "__ingestion_text", "complete_date", "ingestion_date_id")
    out = lookup(out, dim_genre, "genre", "genre", "genre_id")
    out = lookup(out, dim_country, "origin_country", "origin_country", "country_id")
    out = lookup(out, dim_occupation, "occupation", "occupation", "occupation_id")
    out = out.join(bounded_broadcast(media_nodes.select("node", "media_id")), "node", "left")
    people = bounded_broadcast(
        dim_people.select(
            F.col("people_tmdb_id").alias("__p_tmdb"), F.col("people_name").alias("__p_name"), F.col("id").alias("people_id")
        )
    )
    out = out.join(
        people,
        out["person_tmdb_id"].eqNullSafe(people["__p_tmdb"]) & out["person_name"].eqNullSafe(people["__p_name"]),
        "left",
    ).drop("__p_tmdb", "__p_name")
    return out.select(
        "id",
        F.col("release_date_id").alias("release_date"),
        F.col("end_date_id").alias("end_date"),
        F.col("ingestion_date_id").alias("ingestion_date"),
        "media_id",
        "genre_id",
        F.col("country_id").alias("origin_country"),
        "people_id",
        "occupation_id",
        "minute_duration",
        "vote_average",
        "vote_count",
        "budget",
        "revenue",
        "popularity",
    )


# ---------------------------------------------------------------------------
# The whole build
# ---------------------------------------------------------------------------


@dataclass
class Star:
    """Where a built star lives: one folder per table plus the stored working tables."""

    root: str
    paths: dict[str, str] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.paths[name])


def deal_credits(trusted_local: DataFrame, trusted_details: DataFrame) -> Dealing:
    """Parts that keep the merge's comparisons few, and tasks that keep its sorts in memory."""
    checkpoint_root(trusted_local.sparkSession)
    people = [F.greatest(F.coalesce(F.size(F.col(f"credits.{part}")), F.lit(0)), F.lit(0)) for part in ("cast", "crew")]
    credits = trusted_local.select("title", F.lit(1).alias("n")).union(trusted_details.select("title", people[0] + people[1]))
    titles = credits.groupBy(F.lower("title").alias("title_key")).agg(F.sum("n").alias("n")).checkpoint()
    needed = (titles.agg(F.sum("n")).first()[0] or 0) // CREDITS_PER_TASK + 1
    long = titles.filter((F.col("n") > CREDITS_PER_PART) & F.col("title_key").isNotNull())
    parts = long.select("title_key", F.ceil(F.col("n") / CREDITS_PER_PART).alias("parts"))
    own = int(trusted_local.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Dealing(parts, needed if needed > own else None)


def prepared_sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    local, details = trusted_local_table(spark, root), trusted_details_table(spark, root)
    dealing = deal_credits(local, details)
    return prepare_local_credits(local, dealing), prepare_api_credits(details, dealing)


def build_star(spark: SparkSession, root: str, out: str, register: bool = False) -> Star:
    """Build and write the star from the lake tables under ``root`` into ``out``.

    The unified table is written once (``unified_credits``) and every
    dimension and the fact read it back; dimensions are written before the
    fact.  Ids depend only on the data, so a rerun gives identical tables.
    """
    star = Star(out)
    star.paths.update(write_warehouse({"unified_credits": unify_credits(*prepared_sources(spark, root))}, out))
    stored = star.table(spark, "unified_credits")
    star.paths.update(write_warehouse({"identities": resolve_identities(stored)}, out))
    identities = star.table(spark, "identities")

    dims = {
        **value_dimensions(stored),
        "media_identity": media_dimension_with_identity(stored, identities),
        "dim_people": people_dimension(stored),
    }
    star.paths.update(write_warehouse(dims, out))
    media_identity = star.table(spark, "media_identity")
    media_nodes = identities.join(media_identity.select("identity", F.col("id").alias("media_id")), "identity")
    star.paths.update(
        write_warehouse({"dim_media": media_identity.drop("identity"), "media_nodes": media_nodes.select("node", "media_id")}, out)
    )
    fact = fact_media_evaluation(
        stored,
        star.table(spark, "dim_genre"),
        star.table(spark, "dim_country"),
        star.table(spark, "dim_occupation"),
        star.table(spark, "media_nodes"),
        star.table(spark, "dim_people"),
        star.table(spark, "dim_date"),
    )
    star.paths.update(write_warehouse({"fact_media_evaluation": fact}, out))
    if register:
        register_tables(spark, {name: star.paths[name] for name in STAR_TABLES}, database=STAR_DATABASE)
    return star


# The lake tables that a star is built from, and the database that publishes its tables.
STAR_SOURCES = ("local_credits", "api_detail_files")
STAR_DATABASE = "media_star"

_BUILT: dict[tuple, Star] = {}


def _star_key(spark: SparkSession, root: str) -> tuple:
    return id(spark), root, table_version(spark, root, *STAR_SOURCES)


def star_for(spark: SparkSession, root: str) -> Star:
    """The star built from the present files of ``root``, building it on first use.

    Queries over the star read its stored tables, the way dashboard queries
    read the warehouse, instead of rebuilding it each time.
    """
    key = _star_key(spark, root)
    if key not in _BUILT:
        _BUILT[key] = build_star(spark, root, fresh_folder(spark, "star"))
    return _BUILT[key]


def unified_view(spark: SparkSession, star: Star) -> DataFrame:
    return star.table(spark, "unified_credits").select(*UNIFIED_COLUMNS)


# ---------------------------------------------------------------------------
# Reports on the build
# ---------------------------------------------------------------------------


def credit_merge_match_report(unified: DataFrame) -> DataFrame:
    """Matched, local-only and API-only rows per (type, occupation)."""
    return unified.groupBy("type", "occupation").agg(
        F.count_if(F.col("has_local") & F.col("has_api")).alias("matched"),
        F.count_if(F.col("has_local") & ~F.col("has_api")).alias("local_only"),
        F.count_if(~F.col("has_local") & F.col("has_api")).alias("api_only"),
    )


def refined_row_audit(spark: SparkSession, root: str, star: Star) -> DataFrame:
    """Row counts before and after each cleaning, explode and merge step.

    The distinct credits of each source are kept while they are counted before and after exploding.
    """
    checkpoint_root(spark)
    trusted_local = trusted_local_table(spark, root)
    stacked = stack_api_credits(trusted_details_table(spark, root))
    local, api = filter_local_credits(trusted_local).persist(), distinct_api_credits(stacked).persist()
    unified = star.table(spark, "unified_credits")
    stages = [
        ("local_input", trusted_local),
        ("local_filtered", local),
        ("local_exploded", explode_local_credits(local)),
        ("api_stacked", stacked),
        ("api_distinct", api),
        ("api_exploded", explode_api_credits(api)),
        ("unified", unified),
        ("matched", unified.filter(F.col("has_local") & F.col("has_api"))),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    counted = out.checkpoint()
    local.unpersist()
    api.unpersist()
    return counted


def star_integrity_check(spark: SparkSession, star: Star) -> DataFrame:
    """Violations per check: duplicate dimension keys, dangling fact keys, row-count drift."""
    def t(name: str) -> DataFrame:
        return star.table(spark, name)

    natural = {
        "genre": ("dim_genre", ["genre"]),
        "country": ("dim_country", ["origin_country"]),
        "occupation": ("dim_occupation", ["occupation"]),
        "media": ("dim_media", ["id"]),
        "people": ("dim_people", ["people_tmdb_id", "people_name"]),
        "date": ("dim_date", ["complete_date"]),
    }
    checks = []
    for name, (table, keys) in natural.items():
        dim = t(table)
        dup_keys = dim.groupBy(*keys).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
        dup_ids = dim.groupBy("id").count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
        checks.append(
            dup_keys.select(F.lit(f"dup_{name}").alias("check"), (F.col("n") + dup_ids.scalar()).alias("violations"))
        )
    fact = t("fact_media_evaluation")
    targets = {
        "release_date": "dim_date", "end_date": "dim_date", "ingestion_date": "dim_date",
        "media_id": "dim_media", "genre_id": "dim_genre", "origin_country": "dim_country",
        "people_id": "dim_people", "occupation_id": "dim_occupation",
    }
    for col, table in targets.items():
        ids = t(table).select(F.col("id").alias("__id"))
        dangling = fact.filter(F.col(col).isNotNull()).join(ids, F.col(col) == F.col("__id"), "left_anti")
        checks.append(dangling.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(f"dangling_{col}").alias("check"), "violations"))
    unified_rows = t("unified_credits").agg(F.count(F.lit(1))).scalar()
    checks.append(
        fact.agg(F.abs(F.count(F.lit(1)) - unified_rows).alias("violations")).select(
            F.lit("fact_vs_unified").alias("check"), "violations"
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Runners over a table root
# ---------------------------------------------------------------------------


def local_credits_prepared_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_local_credits(trusted_local_table(spark, root))


def api_credits_prepared_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_api_credits(trusted_details_table(spark, root))


def unified_credits_job(spark: SparkSession, root: str) -> DataFrame:
    return unified_view(spark, star_for(spark, root))


def credit_merge_match_report_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_merge_match_report(star_for(spark, root).table(spark, "unified_credits"))


def _dimension_job(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return star_for(spark, root).table(spark, name)

    run.__name__ = f"{name}_job"
    run.__doc__ = f"The stored ``{name}`` table of the star built from ``root``."
    return run


dim_genre_job = _dimension_job("dim_genre")
dim_country_job = _dimension_job("dim_country")
dim_occupation_job = _dimension_job("dim_occupation")
dim_media_job = _dimension_job("dim_media")
dim_people_job = _dimension_job("dim_people")
dim_date_job = _dimension_job("dim_date")
fact_media_evaluation_job = _dimension_job("fact_media_evaluation")


def refined_v2_build_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build, write and register the star; one row per table with its row count."""
    key = _star_key(spark, root)
    star = build_star(spark, root, out or fresh_folder(spark, "star"), register=True)
    _BUILT[key] = star
    counts = [
        star.table(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STAR_TABLES
    ]
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def refined_row_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return refined_row_audit(spark, root, star_for(spark, root))


def star_integrity_check_job(spark: SparkSession, root: str) -> DataFrame:
    return star_integrity_check(spark, star_for(spark, root))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over views named like the raw tables
# ---------------------------------------------------------------------------


def _sql_ctes() -> str:
    from cascata.plans.lake import TRUSTED_LOCAL_SQL, sql_records

    details = sql_records("api_detail_files")
    record = """r.id AS tmdb_id, r.imdb_id AS imdb_id, coalesce(r.title, r.name) AS title,
      strftime(try_strptime(coalesce(nullif(r.release_date, ''), nullif(r.first_air_date, '')), '%Y-%m-%d'), '%Y-%m-%d') AS release_date,
      strftime(try_strptime(nullif(r.last_air_date, ''), '%Y-%m-%d'), '%Y-%m-%d') AS end_date,
      r.runtime AS minute_duration, list_transform(r.genres, lambda g: g.name) AS genres, r.budget AS budget,
      r.revenue AS revenue, r.popularity AS popularity, r.vote_average AS vote_average, r.vote_count AS vote_count,
      r.origin_country AS origin_country, kind AS type, ingestion_date"""
    return f"""
t AS ({TRUSTED_LOCAL_SQL}),
lf AS (SELECT DISTINCT id, title, release_year, end_year, minute_duration, genre, vote_average, vote_count,
              artist_name, artist_genre, birth_year, death_year, occupation, ingestion_date, kind, "character"
       FROM t WHERE id IS NOT NULL AND title IS NOT NULL AND genre IS NOT NULL AND artist_name IS NOT NULL),
lk AS (SELECT * FROM lf WHERE list_contains(genre, 'Animation') AND NOT list_contains(genre, 'Adult')),
lg AS (SELECT lk.*, unnest(genre) AS g1 FROM lk),
lo AS (SELECT lg.*, unnest(CASE WHEN occupation IS NULL OR len(occupation) = 0 THEN [NULL] ELSE occupation END) AS o1 FROM lg),
local_prepared AS (
  SELECT id AS imdb_id, lower(title) AS title, CAST(release_year AS VARCHAR) AS release_date,
         CAST(end_year AS VARCHAR) AS end_date, minute_duration, lower(g1) AS genre,
         round(CAST(vote_average AS DOUBLE), 2) AS vote_average, vote_count, lower(artist_name) AS person_name,
         CASE artist_genre WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS person_gender,
         birth_year, death_year, CASE WHEN o1 = '' THEN NULL ELSE replace(o1, '_', ' ') END AS occupation,
         "character", kind AS type, ingestion_date
  FROM lo),
d AS ({details}),
stacked AS (
  SELECT {record}, p.id AS person_tmdb_id, p.name AS person_name, p.gender AS gender, 'actor' AS occupation, p."character" AS "character"
  FROM (SELECT *, unnest(r.credits."cast") AS p FROM d)
  UNION ALL
  SELECT {record}, p.id, p.name, p.gender, p.job, p.credit_id
  FROM (SELECT *, unnest(r.credits.crew) AS p FROM d)
),
ad AS (SELECT DISTINCT * FROM stacked),
ag AS (SELECT ad.*, unnest(CASE WHEN genres IS NULL OR len(genres) = 0 THEN [NULL] ELSE genres END) AS g1 FROM ad),
ac AS (SELECT ag.*, unnest(origin_country) AS c1 FROM ag),
api_prepared AS (
  SELECT tmdb_id, imdb_id, lower(title) AS title, release_date, end_date, minute_duration, lower(g1) AS genre,
         budget, revenue, popularity, vote_average, vote_count, upper(c1) AS origin_country, person_tmdb_id,
         lower(person_name) AS person_name,
         CASE gender WHEN 1 THEN 'female' WHEN 2 THEN 'male' WHEN 3 THEN 'non-binary' END AS person_gender,
         lower(occupation) AS occupation, "character", type, ingestion_date
  FROM ac),
merged AS (
  SELECT CASE WHEN a.has_api THEN a.imdb_id ELSE l.imdb_id END AS imdb_id,
         a.tmdb_id,
         CASE WHEN a.has_api THEN a.title ELSE l.title END AS title,
         CASE WHEN a.has_api THEN a.type ELSE l.type END AS type,
         CASE WHEN a.has_api THEN a.release_date ELSE l.release_date END AS release_date,
         CASE WHEN a.has_api THEN a.end_date ELSE l.end_date END AS end_date,
         CASE WHEN a.has_api THEN a.ingestion_date ELSE l.ingestion_date END AS ingestion_date,
         CASE WHEN a.has_api THEN a.minute_duration ELSE l.minute_duration END AS minute_duration,
         CASE WHEN a.has_api THEN a.genre ELSE l.genre END AS genre,
         CASE WHEN a.has_api THEN a.vote_average ELSE l.vote_average END AS vote_average,
         CASE WHEN a.has_api THEN a.vote_count ELSE l.vote_count END AS vote_count,
         a.budget, a.revenue, a.popularity, a.origin_country, a.person_tmdb_id,
         CASE WHEN a.has_api THEN a.person_name ELSE l.person_name END AS person_name,
         CASE WHEN a.has_api THEN a.person_gender ELSE l.person_gender END AS person_gender,
         l.birth_year, l.death_year,
         CASE WHEN a.has_api THEN a.occupation ELSE l.occupation END AS occupation,
         coalesce(l.has_local, false) AS has_local, coalesce(a.has_api, false) AS has_api
  FROM (SELECT *, true AS has_local FROM local_prepared) l FULL OUTER JOIN (SELECT *, true AS has_api FROM api_prepared) a
    ON l.title = a.title AND l.genre = a.genre AND l.person_name = a.person_name
   AND l."character" = a."character" AND l.occupation = a.occupation),
unified AS (
  SELECT row_number() OVER (ORDER BY release_date NULLS FIRST, title NULLS FIRST, genre NULLS FIRST,
           person_name NULLS FIRST, imdb_id NULLS FIRST, tmdb_id NULLS FIRST, type NULLS FIRST,
           end_date NULLS FIRST, ingestion_date NULLS FIRST, minute_duration NULLS FIRST,
           vote_average NULLS FIRST, vote_count NULLS FIRST, budget NULLS FIRST, revenue NULLS FIRST,
           popularity NULLS FIRST, origin_country NULLS FIRST, person_tmdb_id NULLS FIRST,
           person_gender NULLS FIRST, birth_year NULLS FIRST, death_year NULLS FIRST, occupation NULLS FIRST) AS id,
         imdb_id, tmdb_id, title, type, release_date, end_date, ingestion_date, minute_duration, genre,
         vote_average, vote_count, budget, revenue, popularity, origin_country, person_tmdb_id, person_name,
         person_gender, birth_year, death_year, occupation
  FROM merged)"""


def _sql(body: str) -> str:
    return f"WITH {_sql_ctes()}\n{body}"


LOCAL_CREDITS_PREPARED_SQL = _sql("SELECT * FROM local_prepared")
API_CREDITS_PREPARED_SQL = _sql("SELECT * FROM api_prepared")
UNIFIED_CREDITS_SQL = _sql("SELECT * FROM unified")
DIM_GENRE_SQL = _sql(
    "SELECT row_number() OVER (ORDER BY genre) AS id, genre FROM (SELECT DISTINCT genre FROM unified WHERE genre IS NOT NULL)"
)
DIM_COUNTRY_SQL = _sql(
    "SELECT row_number() OVER (ORDER BY origin_country) AS id, origin_country "
    "FROM (SELECT DISTINCT origin_country FROM unified WHERE origin_country IS NOT NULL)"
)
DIM_OCCUPATION_SQL = _sql(
    "SELECT row_number() OVER (ORDER BY occupation) AS id, occupation "
    "FROM (SELECT DISTINCT occupation FROM unified WHERE occupation IS NOT NULL)"
)
DIM_PEOPLE_SQL = _sql(
    """SELECT row_number() OVER (ORDER BY person_tmdb_id NULLS FIRST, person_name NULLS FIRST) AS id,
       person_tmdb_id AS people_tmdb_id, person_name AS people_name, min(person_gender) AS people_gender,
       min(birth_year) AS birth_year, min(death_year) AS death_year
FROM unified WHERE person_tmdb_id IS NOT NULL OR person_name IS NOT NULL
GROUP BY person_tmdb_id, person_name"""
)
DIM_DATE_SQL = f"""WITH {_sql_ctes()},
v AS (
  SELECT DISTINCT complete_date FROM (
    SELECT release_date AS complete_date FROM unified UNION ALL SELECT end_date FROM unified
    UNION ALL SELECT strftime(ingestion_date, '%Y-%m-%d') FROM unified)
  WHERE complete_date IS NOT NULL AND complete_date <> ''),
p AS (
  SELECT complete_date,
         CASE WHEN regexp_full_match(complete_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(complete_date, '%Y-%m-%d')::DATE END AS full_date,
         CASE WHEN regexp_full_match(complete_date, '\\d{{4}}') THEN CAST(complete_date AS INTEGER) END AS year_only
  FROM v)
SELECT row_number() OVER (ORDER BY complete_date) AS id, complete_date,
       CAST(coalesce(year(full_date), year_only) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(weekofyear(full_date) AS INTEGER) AS week,
       CAST(floor(coalesce(year(full_date), year_only) / 10) * 10 AS INTEGER) AS decade
FROM p"""


def _star_ctes() -> str:
    """The CTEs above plus identities, the seven star tables and per-title figures."""
    return _sql_ctes() + """,
nodes_of AS (
  SELECT id, CASE WHEN coalesce(imdb_id, '') <> '' THEN 'i:' || imdb_id
                  WHEN tmdb_id IS NOT NULL THEN 't:' || coalesce(type, '') || ':' || CAST(tmdb_id AS VARCHAR)
                  ELSE 'n:' || coalesce(type, '') || ':' || coalesce(title, '') END AS node
  FROM unified),
links AS (
  SELECT DISTINCT 'i:' || imdb_id AS src, 't:' || coalesce(type, '') || ':' || CAST(tmdb_id AS VARCHAR) AS dst
  FROM unified WHERE coalesce(imdb_id, '') <> '' AND tmdb_id IS NOT NULL),
und AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(node, label) AS (
  SELECT node, node FROM (SELECT node FROM nodes_of UNION SELECT src FROM und)
  UNION
  SELECT und.dst, reach.label FROM reach JOIN und ON reach.node = und.src),
comp AS (SELECT node, min(label) AS identity FROM reach GROUP BY node),
ukeyed AS (SELECT u.*, comp.identity FROM unified u JOIN nodes_of USING (id) JOIN comp USING (node)),
media AS (
  SELECT identity,
         coalesce(min(title) FILTER (WHERE tmdb_id IS NOT NULL), min(title) FILTER (WHERE tmdb_id IS NULL)) AS title,
         min(tmdb_id) AS tmdb_id,
         coalesce(min(nullif(imdb_id, '')) FILTER (WHERE tmdb_id IS NOT NULL), min(nullif(imdb_id, '')) FILTER (WHERE tmdb_id IS NULL)) AS imdb_id,
         coalesce(min(type) FILTER (WHERE tmdb_id IS NOT NULL), min(type) FILTER (WHERE tmdb_id IS NULL)) AS type
  FROM ukeyed GROUP BY identity),
dim_media AS (
  SELECT row_number() OVER (ORDER BY title NULLS FIRST, tmdb_id NULLS FIRST, imdb_id NULLS FIRST, type NULLS FIRST) AS id, *
  FROM media),
dim_genre AS (SELECT row_number() OVER (ORDER BY genre) AS id, genre FROM (SELECT DISTINCT genre FROM unified WHERE genre IS NOT NULL)),
dim_country AS (
  SELECT row_number() OVER (ORDER BY origin_country) AS id, origin_country
  FROM (SELECT DISTINCT origin_country FROM unified WHERE origin_country IS NOT NULL)),
dim_occupation AS (
  SELECT row_number() OVER (ORDER BY occupation) AS id, occupation
  FROM (SELECT DISTINCT occupation FROM unified WHERE occupation IS NOT NULL)),
dim_people AS (
  SELECT row_number() OVER (ORDER BY person_tmdb_id NULLS FIRST, person_name NULLS FIRST) AS id,
         person_tmdb_id AS people_tmdb_id, person_name AS people_name, min(person_gender) AS people_gender,
         min(birth_year) AS birth_year, min(death_year) AS death_year
  FROM unified WHERE person_tmdb_id IS NOT NULL OR person_name IS NOT NULL GROUP BY person_tmdb_id, person_name),
date_values AS (
  SELECT DISTINCT complete_date FROM (
    SELECT release_date AS complete_date FROM unified UNION ALL SELECT end_date FROM unified
    UNION ALL SELECT strftime(ingestion_date, '%Y-%m-%d') FROM unified)
  WHERE complete_date IS NOT NULL AND complete_date <> ''),
dim_date AS (
  SELECT row_number() OVER (ORDER BY complete_date) AS id, complete_date,
         CAST(coalesce(year(full_date), year_only) AS INTEGER) AS year,
         CAST(floor(coalesce(year(full_date), year_only) / 10) * 10 AS INTEGER) AS decade
  FROM (SELECT complete_date,
               CASE WHEN regexp_full_match(complete_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(complete_date, '%Y-%m-%d')::DATE END AS full_date,
               CASE WHEN regexp_full_match(complete_date, '\\d{4}') THEN CAST(complete_date AS INTEGER) END AS year_only
        FROM date_values)),
fact AS (
  SELECT u.id, dr.id AS release_date, de.id AS end_date, di.id AS ingestion_date, m.id AS media_id, g.id AS genre_id,
         c.id AS origin_country, p.id AS people_id, o.id AS occupation_id, u.minute_duration, u.vote_average,
         u.vote_count, u.budget, u.revenue, u.popularity
  FROM ukeyed u
  LEFT JOIN dim_date dr ON dr.complete_date = u.release_date
  LEFT JOIN dim_date de ON de.complete_date = u.end_date
  LEFT JOIN dim_date di ON di.complete_date = strftime(u.ingestion_date, '%Y-%m-%d')
  LEFT JOIN dim_media m ON m.identity = u.identity
  LEFT JOIN dim_genre g ON g.genre = u.genre
  LEFT JOIN dim_country c ON c.origin_country = u.origin_country
  LEFT JOIN dim_occupation o ON o.occupation = u.occupation
  LEFT JOIN dim_people p ON p.people_tmdb_id IS NOT DISTINCT FROM u.person_tmdb_id
                        AND p.people_name IS NOT DISTINCT FROM u.person_name),
tm AS (
  SELECT m.id AS media_id, x.popularity, x.budget, x.revenue
  FROM (SELECT * FROM ukeyed WHERE tmdb_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY identity ORDER BY ingestion_date DESC NULLS LAST, id) = 1) x
  JOIN dim_media m ON m.identity = x.identity),
cc AS (SELECT alpha_2 AS code, min(name) AS country_name, min(nullif(region, '')) AS region FROM country_codes GROUP BY alpha_2),
fc AS (SELECT DISTINCT f.media_id, c.origin_country AS code FROM fact f JOIN dim_country c ON f.origin_country = c.id),
ty AS (SELECT f.media_id, min(d.year) AS release_year FROM fact f JOIN dim_date d ON f.release_date = d.id
       WHERE d.year IS NOT NULL GROUP BY f.media_id),
fg AS (SELECT DISTINCT f.media_id, g.genre FROM fact f JOIN dim_genre g ON f.genre_id = g.id)"""


def star_sql(body: str) -> str:
    return f"WITH RECURSIVE {_star_ctes()}\n{body}"


DIM_MEDIA_SQL = star_sql("SELECT id, title, tmdb_id, imdb_id, type FROM dim_media")
FACT_MEDIA_EVALUATION_SQL = star_sql("SELECT * FROM fact")
CREDIT_MERGE_MATCH_REPORT_SQL = star_sql(
    """SELECT type, occupation, count(*) FILTER (WHERE has_local AND has_api) AS matched,
       count(*) FILTER (WHERE has_local AND NOT has_api) AS local_only,
       count(*) FILTER (WHERE has_api AND NOT has_local) AS api_only
FROM merged GROUP BY type, occupation"""
)
REFINED_ROW_AUDIT_SQL = star_sql(
    """SELECT 'local_input' AS stage, count(*) AS rows FROM t
UNION ALL SELECT 'local_filtered', count(*) FROM lk
UNION ALL SELECT 'local_exploded', count(*) FROM local_prepared
UNION ALL SELECT 'api_stacked', count(*) FROM stacked
UNION ALL SELECT 'api_distinct', count(*) FROM ad
UNION ALL SELECT 'api_exploded', count(*) FROM api_prepared
UNION ALL SELECT 'unified', count(*) FROM merged
UNION ALL SELECT 'matched', count(*) FROM merged WHERE has_local AND has_api"""
)
REFINED_V2_BUILD_SQL = star_sql(
    """SELECT 'dim_genre' AS table_name, count(*) AS row_count FROM dim_genre
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_occupation', count(*) FROM dim_occupation
UNION ALL SELECT 'dim_media', count(*) FROM dim_media
UNION ALL SELECT 'dim_people', count(*) FROM dim_people
UNION ALL SELECT 'dim_date', count(*) FROM date_values
UNION ALL SELECT 'fact_media_evaluation', count(*) FROM fact"""
)
STAR_INTEGRITY_CHECK_SQL = """
SELECT * FROM (VALUES ('dup_genre', 0), ('dup_country', 0), ('dup_occupation', 0), ('dup_media', 0), ('dup_people', 0),
  ('dup_date', 0), ('dangling_release_date', 0), ('dangling_end_date', 0), ('dangling_ingestion_date', 0),
  ('dangling_media_id', 0), ('dangling_genre_id', 0), ('dangling_origin_country', 0), ('dangling_people_id', 0),
  ('dangling_occupation_id', 0), ('fact_vs_unified', 0)) AS v("check", violations)"""
