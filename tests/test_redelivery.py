"""Daily reports follow files that change under their old name.  All deliveries here are made up."""

import os

from cascata.streaming.redelivery import report_redelivered_sales

HEADER = '"id","produto","quantidade","preco","data"\n'


def test_corrected_deliveries(spark, scratch):
    clock = iter(range(1_700_000_000, 1_800_000_000, 60))

    def deliver(store, day, *sales):
        path = f"{scratch}/vendas/{store}/dados_de_vendas_202401{day}.csv"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(HEADER + "".join(f'"{i}","{product}","1","2.5","{date}/01/2024"\n' for i, product, date in sales))
        os.utime(path, (next(clock),) * 2)

    def reports():
        found = report_redelivered_sales(spark, f"{scratch}/vendas", f"{scratch}/state").collect()
        return {r[0].day: (r[1].day, r[2].day, *r[3:]) for r in found}

    def written(day):
        folder = f"{scratch}/state/reports/snapshot_date=2024-01-{day}"
        return sorted(os.listdir(folder))

    deliver("a", "11", (1, "pen", "02"), (2, "ink", "03"))
    deliver("b", "11", (3, "pen", "04"))
    deliver("a", "12", (4, "cup", "05"))
    assert reports() == {11: (2, 4, 2, 3, 2), 12: (5, 5, 1, 1, 1)}
    untouched = written(12)
    deliver("a", "11", (1, "box", "06"))
    assert reports() == {11: (4, 6, 2, 2, 3), 12: (5, 5, 1, 1, 1)}
    assert written(12) == untouched
    deliver("a", "11", (1, "box", "06"))  # again, unchanged
    assert reports() == reports() == {11: (4, 6, 2, 2, 3), 12: (5, 5, 1, 1, 1)}
    deliver("a", "11", (1, "pen", "02"), (2, "ink", "03"))  # back to the first version
    assert reports()[11] == (2, 4, 2, 3, 4)
