"""Car rentals: a wide export split into a normalised model and a star.

The export has one row per rental with customer, car, fuel and seller
attributes repeated on every row.  This module

- finds keys whose rows disagree on their entity's attributes,
- splits the table into ten third-normal-form tables (country, state, city,
  customer, seller, brand, model, fuel, car, rental), giving new ids to the
  geography and car-make levels and merging spellings that differ only in
  case,
- rebuilds the wide rows from those tables to check nothing was lost, and
- builds the customer, car, seller and date dimensions and the rental fact.

Entity attributes are chosen with ``min(struct(...))`` per key — one hash
aggregate with a partial step, no window — so a key with disagreeing rows
still yields exactly one dimension row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.functions.dates import combine_date_time_expr
from cascata.operators.keys import assign_dense_ids
from cascata.operators.quality import Rule, check_constraints
from cascata.operators.relational import bounded_broadcast
from cascata.session import fresh_folder
from cascata.sources.files import load_table
from cascata.sources.sinks import register_tables, write_warehouse

WIDE_COLUMNS = [
    "id_locacao", "id_cliente", "nome_cliente", "cidade_cliente", "estado_cliente", "pais_cliente",
    "id_carro", "km_carro", "classi_carro", "marca_carro", "modelo_carro", "ano_carro",
    "id_combustivel", "tipo_combustivel", "data_locacao", "hora_locacao", "qtd_diaria", "vlr_diaria",
    "data_entrega", "hora_entrega", "id_vendedor", "nome_vendedor", "sexo_vendedor", "estado_vendedor",
]


# Entities of the export: key column and the columns that depend on it.
DEPENDENCIES = {
    "rental": ("id_locacao", [c for c in WIDE_COLUMNS if c != "id_locacao"]),
    "customer": ("id_cliente", ["nome_cliente", "cidade_cliente", "estado_cliente", "pais_cliente"]),
    "car": ("id_carro", ["classi_carro", "marca_carro", "modelo_carro", "ano_carro", "id_combustivel"]),
    "fuel": ("id_combustivel", ["tipo_combustivel"]),
    "seller": ("id_vendedor", ["nome_vendedor", "sexo_vendedor", "estado_vendedor"]),
}


def rental_dependency_violations(wide: DataFrame) -> DataFrame:
    """Keys holding more than one distinct tuple of their dependent columns."""
    out = None
    for entity, (key, cols) in DEPENDENCIES.items():
        counted = wide.groupBy(key).agg(F.count_distinct(F.struct(*cols)).alias("variants"))
        found = counted.filter(F.col("variants") > 1).select(
            F.lit(entity).alias("entity"), F.col(key).cast("bigint").alias("key_value"), "variants"
        )
        out = found if out is None else out.unionByName(found)
    return out


def first_by_tuple(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the columns of its row with the smallest tuple (NULL sorts first)."""
    return df.groupBy(key).agg(F.min(F.struct(*cols)).alias("__t")).select(key, "__t.*")


def canonical_spelling(df: DataFrame, col: str) -> DataFrame:
    """``lower(value)`` → smallest original spelling, over the whole column."""
    return df.filter(F.col(col).isNotNull()).groupBy(F.lower(col).alias("__key")).agg(
        F.min(col).alias("__label")
    )


def rental_customer_dimension(wide: DataFrame) -> DataFrame:
    """One row per customer with city, state and country flattened in."""
    first = first_by_tuple(wide, "id_cliente", ["nome_cliente", "cidade_cliente", "estado_cliente", "pais_cliente"])
    return first.select(
        F.col("id_cliente").alias("customer_id"),
        F.col("nome_cliente").alias("customer_name"),
        F.col("cidade_cliente").alias("city"),
        F.col("estado_cliente").alias("state"),
        F.col("pais_cliente").alias("country"),
    )


def _merge_spelling(df: DataFrame, wide: DataFrame, col: str, out: str) -> DataFrame:
    labels = bounded_broadcast(canonical_spelling(wide, col))
    joined = df.join(labels, F.lower(F.col(col)) == F.col("__key"), "left")
    return joined.withColumn(out, F.col("__label")).drop("__key", "__label")


def rental_car_dimension(wide: DataFrame) -> DataFrame:
    """One row per car with brand, model and fuel; brand and model spellings merged."""
    first = first_by_tuple(
        wide, "id_carro",
        ["classi_carro", "marca_carro", "modelo_carro", "ano_carro", "id_combustivel", "tipo_combustivel"],
    )
    merged = _merge_spelling(first, wide, "marca_carro", "brand")
    merged = _merge_spelling(merged, wide, "modelo_carro", "model")
    return merged.select(
        F.col("id_carro").alias("car_id"),
        F.col("classi_carro").alias("chassis"),
        "brand",
        "model",
        F.col("ano_carro").alias("car_year"),
        F.col("id_combustivel").alias("fuel_id"),
        F.col("tipo_combustivel").alias("fuel_type"),
    )


def rental_seller_dimension(wide: DataFrame) -> DataFrame:
    """One row per seller."""
    first = first_by_tuple(wide, "id_vendedor", ["nome_vendedor", "sexo_vendedor", "estado_vendedor"])
    return first.select(
        F.col("id_vendedor").alias("seller_id"),
        F.col("nome_vendedor").alias("seller_name"),
        F.col("sexo_vendedor").alias("seller_sex"),
        F.col("estado_vendedor").alias("state"),
    )


def _moments(wide: DataFrame) -> DataFrame:
    return wide.select(
        combine_date_time_expr(F.col("data_locacao"), F.col("hora_locacao")).alias("pickup_ts"),
        combine_date_time_expr(F.col("data_entrega"), F.col("hora_entrega")).alias("return_ts"),
    )


def rental_date_dimension(wide: DataFrame) -> DataFrame:
    """Distinct pick-up and return moments with calendar parts."""
    m = _moments(wide)
    ts = m.select(F.col("pickup_ts").alias("ts")).unionByName(m.select(F.col("return_ts").alias("ts")))
    distinct = ts.filter(F.col("ts").isNotNull()).distinct()
    c = F.col("ts")
    return distinct.select(
        "ts", F.year(c).alias("year"), F.quarter(c).alias("quarter"), F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"), F.hour(c).alias("hour"), F.minute(c).alias("minute"),
    )


def rental_fact(wide: DataFrame) -> DataFrame:
    """One row per rental: moments, customer, car and seller keys, measures."""
    rentals = wide.select(*WIDE_COLUMNS).distinct()
    return rentals.select(
        F.col("id_locacao").alias("rental_id"),
        combine_date_time_expr(F.col("data_locacao"), F.col("hora_locacao")).alias("pickup_ts"),
        combine_date_time_expr(F.col("data_entrega"), F.col("hora_entrega")).alias("return_ts"),
        F.col("id_cliente").alias("customer_id"),
        F.col("id_carro").alias("car_id"),
        F.col("id_vendedor").alias("seller_id"),
        F.col("km_carro").alias("mileage"),
        F.col("qtd_diaria").alias("days"),
        F.col("vlr_diaria").cast("decimal(18,2)").alias("daily_rate"),
    )


def rental_fleet_occupancy(wide: DataFrame) -> DataFrame:
    """Share of each brand's cars that is out with customers, per month.

    A rental becomes one row for each month that it touches, with its days there as the bits of a
    number.  Combining those bits per car counts overlapping days once, without a row for each day.
    """
    start = F.col("pickup_ts").cast("date")
    stop = F.coalesce(F.col("return_ts").cast("date"), F.date_add(start, F.coalesce("days", F.lit(0))))
    out = rental_fact(wide).filter("pickup_ts is not null").select(
        "car_id", start.alias("start"), F.greatest(start, stop).alias("stop")
    )
    months = F.sequence(F.trunc("start", "month"), F.trunc("stop", "month"), F.expr("interval 1 month"))
    touched = out.withColumn("month", F.explode(months))
    first = F.greatest(F.datediff("start", "month"), F.lit(0))
    last = F.datediff(F.least("stop", F.last_day("month")), "month")
    bits = F.call_function("shiftleft", F.lit(2).cast("bigint"), last) - F.call_function("shiftleft", F.lit(1).cast("bigint"), first)
    per_car = touched.groupBy("month", "car_id").agg(F.bit_count(F.bit_or(bits)).cast("bigint").alias("days"))
    cars = rental_car_dimension(wide).select("car_id", "brand")
    fleet = cars.groupBy(F.col("brand").alias("of")).agg(F.count(F.lit(1)).alias("cars"))
    occupied = per_car.join(cars, "car_id").groupBy("month", "brand").agg(F.sum("days").alias("occupied_days"))
    share = F.col("occupied_days") / (F.col("cars") * F.dayofmonth(F.last_day("month")))
    return occupied.join(fleet, F.col("brand").eqNullSafe(F.col("of"))).select(
        "month", "brand", "cars", "occupied_days", share.alias("occupancy")
    )


def rental_monthly_revenue(wide: DataFrame) -> DataFrame:
    """Rentals, rented days and revenue per pick-up month and car brand.

    Rentals are summed per car before the brand is looked up, so few rows reach the join.
    """
    fact = rental_fact(wide).withColumn("month", F.trunc(F.col("pickup_ts").cast("date"), "month"))
    per_car = fact.groupBy("month", "car_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum("days").alias("days"),
        F.sum(F.col("days").cast("decimal(10,0)") * F.col("daily_rate")).alias("revenue"),
    )
    cars = rental_car_dimension(wide).select("car_id", "brand")
    return per_car.join(cars, "car_id", "left").groupBy("month", "brand").agg(
        F.sum("rentals").alias("rentals"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("rented_days"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def publish_rental_star(wide: DataFrame, out: str, database: str | None = None) -> DataFrame:
    """Store the star below ``out``, register its five tables for SQL users and count their rows.

    Tables of an earlier run are replaced; anything else in the catalogue stays.
    """
    spark = wide.sparkSession
    star = {
        "dim_cliente": rental_customer_dimension(wide),
        "dim_vendedor": rental_seller_dimension(wide),
        "dim_carro": rental_car_dimension(wide),
        "dim_data": rental_date_dimension(wide),
        "fato_locacao": rental_fact(wide),
    }
    names = register_tables(spark, write_warehouse(star, out), database=database)
    counts = [f"SELECT '{relation}' AS relation, count(*) AS row_count FROM {name}" for relation, name in zip(star, names, strict=True)]
    return spark.sql(" UNION ALL ".join(counts))


def rental_geography_ids(wide: DataFrame) -> DataFrame:
    """Country, state and city levels with case variants merged and each level numbered."""
    rows = wide.dropna(how="any", subset=["pais_cliente", "estado_cliente", "cidade_cliente"]).select(
        F.lower("pais_cliente").alias("country_key"),
        F.lower("estado_cliente").alias("state_key"),
        F.lower("cidade_cliente").alias("city_key"),
        "pais_cliente", "estado_cliente", "cidade_cliente",
    )
    countries = rows.groupBy("country_key").agg(F.min("pais_cliente").alias("country"))
    countries = assign_dense_ids(countries, ["country_key"], out="country_id")
    states = rows.groupBy("country_key", "state_key").agg(F.min("estado_cliente").alias("state"))
    states = assign_dense_ids(states, ["country_key", "state_key"], out="state_id")
    cities = rows.groupBy("country_key", "state_key", "city_key").agg(F.min("cidade_cliente").alias("city"))
    cities = assign_dense_ids(cities, ["country_key", "state_key", "city_key"], out="city_id")
    joined = cities.join(states, ["country_key", "state_key"]).join(countries, ["country_key"])
    return joined.select("city_id", "city", "state_id", "state", "country_id", "country")


def normalize_rentals(wide: DataFrame) -> dict[str, DataFrame]:
    """Ten third-normal-form tables, parents first.

    Country, state, city, brand and model get new ids (case variants are one
    row, smallest spelling as label); customers, sellers, fuels, cars and
    rentals keep their source ids.  A seller state that no customer has
    stays NULL, for the constraint check to report.
    """
    geo_rows = wide.dropna(how="any", subset=["pais_cliente", "estado_cliente", "cidade_cliente"])
    geo = rental_geography_ids(geo_rows)
    country = geo.select("country_id", F.col("country").alias("name")).distinct()
    state = geo.select("state_id", F.col("state").alias("name"), "country_id").distinct()
    city = geo.select("city_id", F.col("city").alias("name"), "state_id").distinct()

    geo_keys = geo.select(
        "city_id", "state_id",
        F.lower("country").alias("__ck"), F.lower("state").alias("__sk"), F.lower("city").alias("__tk"),
    )
    customers = rental_customer_dimension(wide)
    customer = customers.join(
        geo_keys,
        (F.lower("country") == F.col("__ck")) & (F.lower("state") == F.col("__sk")) & (F.lower("city") == F.col("__tk")),
        "left",
    ).select(F.col("customer_id"), F.col("customer_name").alias("name"), "city_id")

    state_by_name = state.groupBy(F.lower("name").alias("__sk")).agg(F.min("state_id").alias("state_id"))
    sellers = rental_seller_dimension(wide)
    seller = sellers.join(state_by_name, F.lower("state") == F.col("__sk"), "left").select(
        "seller_id", F.col("seller_name").alias("name"), F.col("seller_sex").alias("sex"), "state_id"
    )

    cars = rental_car_dimension(wide)
    brand = assign_dense_ids(
        cars.filter(F.col("brand").isNotNull()).select(F.col("brand").alias("name")).distinct(), ["name"],
        out="brand_id",
    )
    model = assign_dense_ids(
        cars.filter(F.col("model").isNotNull())
        .join(brand, F.col("brand") == F.col("name"), "left")
        .select("brand_id", F.col("model").alias("name"))
        .distinct(),
        ["brand_id", "name"],
        out="model_id",
    )
    fuel = cars.filter(F.col("fuel_id").isNotNull()).groupBy("fuel_id").agg(F.min("fuel_type").alias("fuel_type"))
    car = (
        cars.join(brand.select(F.col("brand_id"), F.col("name").alias("__b")), F.col("brand") == F.col("__b"), "left")
        .join(
            model.select(F.col("model_id"), F.col("brand_id").alias("__mb"), F.col("name").alias("__m")),
            (F.col("model") == F.col("__m")) & F.col("brand_id").eqNullSafe(F.col("__mb")),
            "left",
        )
        .select("car_id", "chassis", "model_id", "car_year", "fuel_id")
    )
    rental = rental_fact(wide)
    return {
        "country": country, "state": state, "city": city, "customer": customer, "seller": seller,
        "brand": brand.select("brand_id", "name"), "model": model.select("model_id", "brand_id", "name"),
        "fuel": fuel, "car": car, "rental": rental,
    }


# The ten tables, parents before the tables that reference them.
MODEL_TABLES = ["country", "state", "city", "customer", "seller", "brand", "model", "fuel", "car", "rental"]


def store_model(wide: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the ten normalised tables (parents first) and return them read back.

    Checks and rebuilds then read the stored tables instead of recomputing
    the split once per rule.
    """
    spark = wide.sparkSession
    # Every table is derived from the export; keep it while the ten are written.
    kept = wide.persist(StorageLevel.MEMORY_AND_DISK)
    paths = write_warehouse(normalize_rentals(kept), out, order=MODEL_TABLES)
    kept.unpersist()
    return {name: spark.read.parquet(paths[name]) for name in MODEL_TABLES}


def rebuild_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the normalised tables back into one typed row per rental."""
    t = tables
    customer = (
        t["customer"].withColumnRenamed("name", "customer_name")
        .join(t["city"].withColumnRenamed("name", "city"), "city_id", "left")
        .join(t["state"].withColumnRenamed("name", "state"), "state_id", "left")
        .join(t["country"].withColumnRenamed("name", "country"), "country_id", "left")
        .select("customer_id", "customer_name", "city", "state", "country")
    )
    car = (
        t["car"].join(t["model"].withColumnRenamed("name", "model"), "model_id", "left")
        .join(t["brand"].withColumnRenamed("name", "brand"), "brand_id", "left")
        .join(t["fuel"], "fuel_id", "left")
        .select("car_id", "chassis", "brand", "model", "car_year", "fuel_id", "fuel_type")
    )
    seller_state = t["state"].select("state_id", F.col("name").alias("seller_state"))
    seller = t["seller"].join(seller_state, "state_id", "left").select(
        "seller_id", F.col("name").alias("seller_name"), F.col("sex").alias("seller_sex"), "seller_state"
    )
    return (
        t["rental"].join(customer, "customer_id", "left").join(car, "car_id", "left").join(seller, "seller_id", "left")
        .select(*TYPED_COLUMNS)
    )


# Labels whose case variants the model merges into one spelling.
MERGED_LABELS = ["city", "state", "country", "brand", "model", "seller_state"]

TYPED_COLUMNS = [
    "rental_id", "customer_id", "customer_name", "city", "state", "country", "car_id", "mileage",
    "chassis", "brand", "model", "car_year", "fuel_id", "fuel_type", "pickup_ts", "days", "daily_rate",
    "return_ts", "seller_id", "seller_name", "seller_sex", "seller_state",
]


def typed_source(wide: DataFrame) -> DataFrame:
    """The export's rows in the rebuilt shape (moments parsed, names as delivered)."""
    return wide.select(
        F.col("id_locacao").alias("rental_id"), F.col("id_cliente").alias("customer_id"),
        F.col("nome_cliente").alias("customer_name"), F.col("cidade_cliente").alias("city"),
        F.col("estado_cliente").alias("state"), F.col("pais_cliente").alias("country"),
        F.col("id_carro").alias("car_id"), F.col("km_carro").alias("mileage"),
        F.col("classi_carro").alias("chassis"), F.col("marca_carro").alias("brand"),
        F.col("modelo_carro").alias("model"), F.col("ano_carro").alias("car_year"),
        F.col("id_combustivel").alias("fuel_id"), F.col("tipo_combustivel").alias("fuel_type"),
        combine_date_time_expr(F.col("data_locacao"), F.col("hora_locacao")).alias("pickup_ts"),
        F.col("qtd_diaria").alias("days"), F.col("vlr_diaria").cast("decimal(18,2)").alias("daily_rate"),
        combine_date_time_expr(F.col("data_entrega"), F.col("hora_entrega")).alias("return_ts"),
        F.col("id_vendedor").alias("seller_id"), F.col("nome_vendedor").alias("seller_name"),
        F.col("sexo_vendedor").alias("seller_sex"), F.col("estado_vendedor").alias("seller_state"),
    ).distinct()


def rental_lossless_check(wide: DataFrame, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the wide rows from the normalised tables and count what came back.

    Rows are compared exactly (NULL equal to NULL) after parsing moments, so
    rows whose labels were merged with another spelling, or whose keys carry
    two versions of an entity, are reported as not coming back;
    ``matched_ignoring_case`` counts the rows that come back once merged
    spellings are compared without case, leaving only genuine conflicts.
    """
    source = typed_source(wide)
    rebuilt = rebuild_wide(tables or normalize_rentals(wide)).distinct()
    matched = source.intersect(rebuilt)

    def folded(df: DataFrame) -> DataFrame:
        return df.select(*[F.lower(c).alias(c) if c in MERGED_LABELS else F.col(c) for c in TYPED_COLUMNS])

    matched_folded = folded(source).intersectAll(folded(rebuilt))
    src, reb, hit, hit_folded = (
        df.agg(F.count(F.lit(1))).scalar() for df in (source, rebuilt, matched, matched_folded)
    )
    one = wide.sparkSession.range(1)
    return one.select(
        src.alias("source_rows"),
        reb.alias("rebuilt_rows"),
        hit.alias("matched_rows"),
        (src - hit).alias("missing_rows"),
        hit_folded.alias("matched_ignoring_case"),
        ((src - hit) == F.lit(0)).alias("lossless"),
    )


# Keys, required columns and references of the normalised model.
MODEL_RULES = [
    Rule("country", "primary_key", ("country_id",)),
    Rule("state", "primary_key", ("state_id",)),
    Rule("city", "primary_key", ("city_id",)),
    Rule("customer", "primary_key", ("customer_id",)),
    Rule("seller", "primary_key", ("seller_id",)),
    Rule("brand", "primary_key", ("brand_id",)),
    Rule("model", "primary_key", ("model_id",)),
    Rule("fuel", "primary_key", ("fuel_id",)),
    Rule("car", "primary_key", ("car_id",)),
    Rule("rental", "primary_key", ("rental_id",)),
    Rule("state", "foreign_key", ("country_id",), "country", ("country_id",)),
    Rule("city", "foreign_key", ("state_id",), "state", ("state_id",)),
    Rule("customer", "foreign_key", ("city_id",), "city", ("city_id",)),
    Rule("seller", "foreign_key", ("state_id",), "state", ("state_id",)),
    Rule("model", "foreign_key", ("brand_id",), "brand", ("brand_id",)),
    Rule("car", "foreign_key", ("model_id",), "model", ("model_id",)),
    Rule("car", "foreign_key", ("fuel_id",), "fuel", ("fuel_id",)),
    Rule("rental", "foreign_key", ("customer_id",), "customer", ("customer_id",)),
    Rule("rental", "foreign_key", ("car_id",), "car", ("car_id",)),
    Rule("rental", "foreign_key", ("seller_id",), "seller", ("seller_id",)),
    Rule("customer", "not_null", ("name", "city_id")),
    Rule("seller", "not_null", ("name", "state_id")),
    Rule("car", "not_null", ("model_id", "fuel_id")),
    Rule("rental", "not_null", ("pickup_ts", "customer_id", "car_id", "seller_id")),
]


def rental_constraint_violations(wide: DataFrame, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Primary-key, foreign-key and NOT NULL violations of the normalised model.

    A seller whose state no customer lives in, for instance, shows up as a
    NULL ``state_id`` instead of breaking the load.
    """
    return check_constraints(tables or normalize_rentals(wide), MODEL_RULES)


# ---------------------------------------------------------------------------
# Runners over a table root
# ---------------------------------------------------------------------------


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "rental_wide")


def rental_dependency_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_dependency_violations(_wide(spark, root))


def rental_customer_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_customer_dimension(_wide(spark, root))


def rental_car_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_car_dimension(_wide(spark, root))


def rental_seller_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_seller_dimension(_wide(spark, root))


def rental_date_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_date_dimension(_wide(spark, root))


def rental_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_fact(_wide(spark, root))


def rental_fleet_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_fleet_occupancy(load_table(spark, root, "rental_wide"))


def rental_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_monthly_revenue(_wide(spark, root))


def rental_star_publish_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return publish_rental_star(_wide(spark, root), out or fresh_folder(spark, "rental_star"))


def rental_geography_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_geography_ids(_wide(spark, root))


def rental_normalize_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Write the ten normalised tables; one row per table with its row count."""
    tables = store_model(_wide(spark, root), out_folder or fresh_folder(spark, "rental_model"))
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def rental_constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    wide = _wide(spark, root)
    return rental_constraint_violations(wide, store_model(wide, fresh_folder(spark, "rental_model")))


def rental_lossless_check_job(spark: SparkSession, root: str) -> DataFrame:
    wide = _wide(spark, root)
    return rental_lossless_check(wide, store_model(wide, fresh_folder(spark, "rental_model")))


RENTAL_DEPENDENCY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, CAST({key} AS BIGINT) AS key_value, count(DISTINCT ROW({', '.join(cols)})) AS variants "
    f"FROM rental_wide GROUP BY {key} HAVING count(DISTINCT ROW({', '.join(cols)})) > 1"
    for entity, (key, cols) in DEPENDENCIES.items()
)

RENTAL_CUSTOMER_DIMENSION_SQL = """
SELECT id_cliente AS customer_id, nome_cliente AS customer_name, cidade_cliente AS city,
       estado_cliente AS state, pais_cliente AS country
FROM rental_wide
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY nome_cliente NULLS FIRST, cidade_cliente NULLS FIRST,
                           estado_cliente NULLS FIRST, pais_cliente NULLS FIRST) = 1"""

RENTAL_SELLER_DIMENSION_SQL = """
SELECT id_vendedor AS seller_id, nome_vendedor AS seller_name, sexo_vendedor AS seller_sex, estado_vendedor AS state
FROM rental_wide
QUALIFY row_number() OVER (PARTITION BY id_vendedor ORDER BY nome_vendedor NULLS FIRST, sexo_vendedor NULLS FIRST,
                           estado_vendedor NULLS FIRST) = 1"""

RENTAL_FACT_SQL = """
SELECT DISTINCT id_locacao AS rental_id,
  CASE WHEN regexp_full_match(hora_locacao, '\\d{1,2}:\\d{2}') THEN try_strptime(data_locacao || ' ' || lpad(hora_locacao, 5, '0'), '%Y%m%d %H:%M') END AS pickup_ts,
  CASE WHEN regexp_full_match(hora_entrega, '\\d{1,2}:\\d{2}') THEN try_strptime(data_entrega || ' ' || lpad(hora_entrega, 5, '0'), '%Y%m%d %H:%M') END AS return_ts,
  id_cliente AS customer_id, id_carro AS car_id, id_vendedor AS seller_id, km_carro AS mileage,
  qtd_diaria AS days, vlr_diaria AS daily_rate
FROM rental_wide"""

RENTAL_CAR_DIMENSION_SQL = """
WITH f AS (
  SELECT * FROM rental_wide
  QUALIFY row_number() OVER (PARTITION BY id_carro ORDER BY classi_carro NULLS FIRST, marca_carro NULLS FIRST,
          modelo_carro NULLS FIRST, ano_carro NULLS FIRST, id_combustivel NULLS FIRST, tipo_combustivel NULLS FIRST) = 1),
b AS (SELECT lower(marca_carro) AS k, min(marca_carro) AS l FROM rental_wide WHERE marca_carro IS NOT NULL GROUP BY 1),
m AS (SELECT lower(modelo_carro) AS k, min(modelo_carro) AS l FROM rental_wide WHERE modelo_carro IS NOT NULL GROUP BY 1)
SELECT id_carro AS car_id, classi_carro AS chassis, b.l AS brand, m.l AS model, ano_carro AS car_year,
       id_combustivel AS fuel_id, tipo_combustivel AS fuel_type
FROM f LEFT JOIN b ON lower(f.marca_carro) = b.k LEFT JOIN m ON lower(f.modelo_carro) = m.k"""

RENTAL_DATE_DIMENSION_SQL = """
WITH m AS (
  SELECT CASE WHEN regexp_full_match(hora_locacao, '\\d{1,2}:\\d{2}') THEN try_strptime(data_locacao || ' ' || lpad(hora_locacao, 5, '0'), '%Y%m%d %H:%M') END AS ts FROM rental_wide
  UNION
  SELECT CASE WHEN regexp_full_match(hora_entrega, '\\d{1,2}:\\d{2}') THEN try_strptime(data_entrega || ' ' || lpad(hora_entrega, 5, '0'), '%Y%m%d %H:%M') END FROM rental_wide)
SELECT ts, CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute
FROM m WHERE ts IS NOT NULL"""

RENTAL_MONTHLY_REVENUE_SQL = f"""
SELECT date_trunc('month', f.pickup_ts)::DATE AS month, c.brand, count(*) AS rentals, coalesce(sum(f.days), 0) AS rented_days,
       coalesce(sum(f.days * f.daily_rate), 0) AS revenue
FROM ({RENTAL_FACT_SQL}) f LEFT JOIN ({RENTAL_CAR_DIMENSION_SQL}) c USING (car_id) GROUP BY 1, 2"""

RENTAL_FLEET_OCCUPANCY_SQL = f"""
WITH c AS (SELECT car_id, brand FROM ({RENTAL_CAR_DIMENSION_SQL})),
r AS (SELECT car_id, pickup_ts::DATE AS a, coalesce(return_ts::DATE, pickup_ts::DATE + coalesce(days, 0)::INTEGER) AS b
      FROM ({RENTAL_FACT_SQL}) WHERE pickup_ts IS NOT NULL),
d AS (SELECT DISTINCT car_id, unnest(generate_series(a, greatest(a, b), INTERVAL 1 DAY))::DATE AS day FROM r)
SELECT date_trunc('month', day)::DATE AS month, brand,
       (SELECT count(*) FROM c AS o WHERE o.brand IS NOT DISTINCT FROM c.brand) AS cars, count(*) AS occupied_days,
       count(*) / (cars * day(last_day(date_trunc('month', day)::DATE))) AS occupancy
FROM d JOIN c USING (car_id) GROUP BY 1, 2, 3, last_day(date_trunc('month', day)::DATE), date_trunc('month', day)"""

RENTAL_STAR_PUBLISH_SQL = f"""
SELECT 'dim_cliente' AS relation, count(*) AS row_count FROM ({RENTAL_CUSTOMER_DIMENSION_SQL})
UNION ALL SELECT 'dim_vendedor', count(*) FROM ({RENTAL_SELLER_DIMENSION_SQL})
UNION ALL SELECT 'dim_carro', count(*) FROM ({RENTAL_CAR_DIMENSION_SQL})
UNION ALL SELECT 'dim_data', count(*) FROM ({RENTAL_DATE_DIMENSION_SQL})
UNION ALL SELECT 'fato_locacao', count(*) FROM ({RENTAL_FACT_SQL})"""

RENTAL_GEOGRAPHY_IDS_SQL = """
WITH r AS (
  SELECT lower(pais_cliente) AS ck, lower(estado_cliente) AS sk, lower(cidade_cliente) AS tk,
         pais_cliente, estado_cliente, cidade_cliente
  FROM rental_wide WHERE pais_cliente IS NOT NULL AND estado_cliente IS NOT NULL AND cidade_cliente IS NOT NULL),
c AS (SELECT ck, min(pais_cliente) AS country, row_number() OVER (ORDER BY ck) AS country_id FROM r GROUP BY ck),
s AS (SELECT ck, sk, min(estado_cliente) AS state, row_number() OVER (ORDER BY ck, sk) AS state_id FROM r GROUP BY ck, sk),
t AS (SELECT ck, sk, tk, min(cidade_cliente) AS city, row_number() OVER (ORDER BY ck, sk, tk) AS city_id FROM r GROUP BY ck, sk, tk)
SELECT city_id, city, state_id, state, country_id, country FROM t JOIN s USING (ck, sk) JOIN c USING (ck)"""
