import pytest

from tallyhouse.operators.serial import with_ids_by_quantiles
from tests.comparing import to_sorted_tuples
from tests.made_up import make_df

SKEWED_ROWS = [
    *(
        (key, 0)
        for key in (-(2**63), 2**63 - 1, *range(-40, 400), *range(2**60, 2**60 + 300))
    ),
    *((7, pos) for pos in range(1, 300)),
]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rows", [SKEWED_ROWS, [(5, 0)], []], ids=["uneven", "single", "empty"]
)
def test_ids_by_quantiles_are_ordered_and_contiguous(spark, rows):
    result_df = with_ids_by_quantiles(
        make_df(spark, "key long, pos int", rows), "id", ["key", "pos"], after=2**40
    )
    assert to_sorted_tuples(result_df.select("id", "key", "pos")) == [
        (n, *row) for n, row in enumerate(sorted(rows), 2**40 + 1)
    ]


def test_ids_by_quantiles_use_single_shuffle(spark, capsys):
    with_ids_by_quantiles(spark.range(1000), "serial", ["id"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 1
