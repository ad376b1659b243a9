"""Monthly price quantiles from stored daily sketches."""

import bisect
import math

from cascata.plans import price_quantiles
from cascata.plans.sales import typed_sales


def check(got, typed, tolerance):
    prices = {}
    for r in typed.filter("preco is not null").collect():
        prices.setdefault(r.snapshot_date and r.snapshot_date.replace(day=1), []).append(float(r.preco))
    assert {r.month: r.sales for r in got} == {m: len(p) for m, p in prices.items()}
    for row in got:
        ordered = sorted(prices[row.month])
        for name, q in price_quantiles.QUANTILES.items():
            slack = tolerance * len(ordered)
            low, high = bisect.bisect_left(ordered, row[name]), bisect.bisect_right(ordered, row[name])
            assert low - slack <= math.ceil(q * len(ordered)) <= high + slack


def test_quantiles_of_all_deliveries(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        got = price_quantiles.sales_price_quantiles_job(spark, root).collect()
        check(got, typed_sales(spark.read.parquet(f"{root}/sales_daily.parquet")), 0.01)


def test_a_day_delivered_again_replaces_its_sketch(spark, scratch):
    def delivered(day, prices):
        rows = [(f"v/dados_de_vendas_202401{day:02d}.csv", str(i), "a", "1", p, "01/01/2024") for i, p in enumerate(prices)]
        return spark.createDataFrame(rows, "source_file string, id string, produto string, quantidade string, preco string, data string")

    first, second, again = (delivered(*d) for d in [(1, ["1", "2", "x", None]), (2, ["3", "4"]), (1, ["10", "20", "30"])])
    none = delivered(3, ["?"])
    for sales in (first, second, again, none):
        got = price_quantiles.update_price_quantiles(spark, sales, f"{scratch}/sketches").collect()
    assert [(r.days, r.sales) for r in got] == [(2, 5)]
    check(got, typed_sales(again.union(second)), 0)
    assert price_quantiles.update_price_quantiles(spark, none, f"{scratch}/empty").count() == 0
