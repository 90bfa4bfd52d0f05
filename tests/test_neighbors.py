"""Tests for the shuffle volume of the nearest-neighbor search."""

from hazeline.columns import FEATURE_COLS
from hazeline.models import neighbors
from hazeline.models.neighbors import NeighborIndex
from hazeline.session import NEIGHBOR_REGION_ROWS


def points(spark, n_rows, x_expr, y_expr="0"):
    """Build rows whose first two features are SQL expressions over ``id``; the rest are zero."""
    values = ", ".join(
        f"double({expr})" for expr in (x_expr, y_expr, *"0" * (len(FEATURE_COLS) - 2))
    )
    base_cols = (
        "id AS station_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "double(id) AS aqi",
    )
    features_col = f"cast(array({values}) AS array<double>) AS features"
    return spark.range(n_rows).selectExpr(*base_cols, features_col)


def test_search_prunes_distant_regions(spark, configure, monkeypatch):
    configure(NEIGHBOR_REGION_ROWS.key, 128)
    index = NeighborIndex.build(points(spark, 1_000, "id"), 3, by_station=False)

    def by_region_spy(queries, *args):
        query_counts.append(queries.count())
        return original_by_region(queries, *args)

    query_counts = []
    original_by_region = neighbors.by_region
    monkeypatch.setattr(neighbors, "by_region", by_region_spy)
    (result,) = index.search(points(spark, 1, "0", "5000"), 3).collect()
    assert [neighbor.station_id for neighbor in result.neighbors] == [0, 1, 2]
    assert sum(query_counts) == 1


def test_index_build_ranks_only_heavily_duplicated_points(spark, monkeypatch):
    def top_rows_spy(df, *args):
        ranked_counts.append(df.count())
        return original_top_rows(df, *args)

    ranked_counts = []
    original_top_rows = neighbors.top_rows
    monkeypatch.setattr(neighbors, "top_rows", top_rows_spy)
    index = NeighborIndex.build(
        points(spark, 100, "least(id, 90)"), 3, by_station=False
    )
    assert sorted(row.station_id for row in index.points.collect()) == list(range(93))
    assert ranked_counts == [10]
