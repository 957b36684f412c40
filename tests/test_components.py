"""Components are found with few more rows written than there are links."""

from fillrate.operators.components import connected_components
from fillrate.sources.store import TableStore


def test_rounds_shrink_the_graph(spark, tmp_path):
    store, written = TableStore(spark, str(tmp_path)), []

    def stored(df):
        table = store.scratch(df)
        written.append(table.count())
        return table

    n = 2000
    links = spark.range(1, n).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 5000L, 5000L UNION ALL SELECT 6000L, NULL"))
    found = {r.node: r.component for r in connected_components(links, stored).collect()}
    assert found == dict.fromkeys(range(n), 0) | {5000: 5000}
    assert sum(written) < 12 * n
