"""Names that nearly match, and a title history that grows in any order."""

from pyspark.sql import functions as F

from cascata.plans import source_links, title_history


def test_names_one_typo_apart(spark):
    ours = ["José  Lima", "jose lima", "Ana Pau", "Aan Paul", "Bo", "B", "Rita Alves", "Ze\u0301", "  ", None, "exact", "ab", "abcd", "x" * 300]
    theirs = [(1, "Jose Lima"), (2, "Ana Paul"), (3, "ob"), (4, "rita alvesa"), (5, "Rita Alvos"), (6, "z\u00e9"), (7, "EXACT "),
              (8, "exacta"), (9, None), (None, "Ana Pau"), (10, ""), (11, "ba"), (12, "bcda"), (13, "x" * 299), (1, "JOSE LIMA")]
    local = spark.createDataFrame([(n,) for n in ours], "artist_name string")
    person = "struct<id:bigint,name:string,gender:int,popularity:double,character:string,job:string,credit_id:string>"
    details = spark.createDataFrame(
        [(([], [(i, n, 0, 0.0, "", "", "") for i, n in theirs]),)], f"credits struct<`cast`:array<{person}>,crew:array<{person}>>"
    )
    got = {tuple(r) for r in source_links.people_fuzzy_links(local, details).collect()}
    assert got == {
        ("josé  lima", "jose lima", 1, 0), ("aan paul", "ana paul", 2, 1), ("ana pau", "ana paul", 2, 1), ("bo", "ob", 3, 1),
        ("b", "ob", 3, 1), ("rita alves", "rita alvesa", 4, 1), ("rita alves", "rita alvos", 5, 1), ("ze\u0301", "z\u00e9", 6, 0), ("bo", "ba", 11, 1),
        ("ab", "ba", 11, 1), ("ab", "ob", 3, 1), ("b", "ba", 11, 1), ("x" * 300, "x" * 299, 13, 1),
    }


def test_history_does_not_depend_on_the_order_of_pages(spark, data_root, scratch):
    pages = spark.read.parquet(f"{data_root}/sf0.001/api_listing_pages.parquet")
    whole = sorted(map(tuple, title_history.versions(title_history.observations(pages)).collect()), key=str)
    part = F.pmod(F.xxhash64("kind", "page", "fetched_at"), F.lit(3))
    for number in (2, 0, 2, 1):  # the second time changes nothing
        merged = title_history.merge_pages(spark, pages.filter(part == number), f"{scratch}/history")
    assert sorted(map(tuple, merged.collect()), key=str) == whole
    assert any(r[2] > 2 for r in whole)


def test_late_page_splits_a_version(spark, scratch):
    schema = "kind string, page long, fetched_at timestamp_ntz, results array<struct<id:bigint,title:string,name:string,popularity:double,vote_average:double,vote_count:int>>"

    def page(day, votes):
        return spark.sql(f"SELECT 'movie' kind, 1L page, timestamp_ntz'2024-01-0{day}' fetched_at").withColumn(
            "results", F.from_json(F.lit(f'[{{"id":1,"title":"A","vote_count":{votes}}}]'), schema.split("results ")[1])
        )

    for day, votes in ((1, 5), (3, 5), (4, 6), (2, 7)):
        history = title_history.merge_pages(spark, page(day, votes), scratch + "/h")
    got = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.vote_count) for r in history.orderBy("version").collect()]
    assert got == [(1, 1, 2, 5), (2, 2, 3, 7), (3, 3, 4, 5), (4, 4, None, 6)]
