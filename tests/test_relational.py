from decimal import Decimal

from flintwork.plans import relational
from flintwork.sources.literals import fetch_values
from tests.support import assert_rows_equal, get_physical_plan, write_tables


def test_sum_is_exact_beyond_int64_range(spark, tmp_path):
    tables_dir = write_tables(tmp_path, numbers=[(2**63 - 1,)] * 5 + [(None,)])
    assert relational.numbers_doubled_sum(spark, tables_dir).collect() == [
        (Decimal(10 * (2**63 - 1)), 5)
    ]


def test_even_numbers_can_be_fetched_one_partition_at_a_time(spark, awkward_dir):
    values = sorted(fetch_values(relational.numbers_even(spark, awkward_dir)))
    assert values == [-(2**63), -18, 0, 18, 18, 1_000_000_006, 2**63 - 2]


def test_projection_accepts_custom_expressions(spark, awkward_dir):
    projected_df = relational.expression_projection(
        spark, awkward_dir, ["line_id", "upper(value) AS loud"]
    )
    assert_rows_equal(projected_df.filter("line_id = 1"), [(1, "RED BLUE RED")])


def test_preview_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(relational.people_preview(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_price_filter_and_projection_are_pushed_down(spark, sample_dir, capsys):
    relational.segment_order_value(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(o_totalprice,100000.0)" in plan
    assert "ReadSchema: struct<o_custkey:bigint,o_totalprice:double>" in plan
