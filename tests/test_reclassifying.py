"""Tests for the intermediate data written when reclassifying with new category rules."""

from unittest.mock import Mock

from pyspark.sql import functions as F

from gigatlas import schemas
from gigatlas.settings import SPRING_2024
from gigatlas.sources import clean_table
from tests.support import make_clean_postings, column, small_taxonomy


def test_reclassify_materialises_only_changed_labels(spark, tmp_path, monkeypatch):
    stale_category = F.expr("if(seq = 2, 'Old', category)")
    label_cols = {"country_grouped": F.col("country"), "category": stale_category}
    clean_df = (
        make_clean_postings(spark, [{}] * 5)
        .withColumns(label_cols)
        .select(*schemas.CLEAN)
    )
    path = f"{tmp_path}/clean"
    materialise_spy = Mock(side_effect=clean_table.materialise)
    clean_table.write_clean_table(clean_df, path, SPRING_2024)
    monkeypatch.setattr(clean_table, "materialise", materialise_spy)
    changed_df = clean_table.reclassify(spark, path, small_taxonomy(spark), SPRING_2024)
    assert column(changed_df, "seq") == [2]
    assert [call.args[0].count() for call in materialise_spy.call_args_list] == [1]
    assert (
        column(clean_table.read_clean_table(spark, path), "category") == ["Design"] * 5
    )
