"""Helpers for inspecting Spark query plans and stage metrics."""

import io
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile


def get_physical_plan(rows, mode="formatted"):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def get_final_plan(rows):
    """Run a query and return its final plan after adaptive query execution (AQE)."""
    rows.toArrow()
    return get_physical_plan(rows, "simple").split("== Initial Plan ==")[0]


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    previous_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    stages = []
    yield stages
    stages.extend(
        takewhile(
            lambda stage: stage.stageId() > previous_stage_id,
            iter_stages_newest_first(),
        )
    )
