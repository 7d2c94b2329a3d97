"""Laws of the merge on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventloom.operators.windows import merge_ordered, window_distinct_count

ROW = st.tuples(st.sampled_from(["a", "b", "a ", "A", None]), st.one_of(st.none(), st.integers(-300, 600)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(1, 6))
def test_merge_laws(spark, rows, parts):
    data = [(i, vin, t) for i, (vin, t) in enumerate(rows)]
    data += data[: len(data) // 4]  # some exact copies
    df = spark.createDataFrame(data, "seq long, vin string, eventTime long")
    merged = merge_ordered(df, 100).collect()
    again = merge_ordered(df.repartition(parts), 100).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, again))

    valid = [r for r in data if r[1] is not None and r[2] is not None]
    winners = {}
    for seq, vin, t in valid:
        winners[(vin, t)] = max(winners.get((vin, t), -1), seq)
    assert {(r.vin, r.eventTime): r.seq for r in merged} == winners
    assert len(merged) == len(winners)

    by_window = {}
    for r in merged:
        assert r.windowStart <= r.eventTime < r.windowStart + 100 and r.windowStart % 100 == 0
        by_window.setdefault((r.vin, r.windowStart), []).append((r.eventTime, r.cnt))
    sizes = {(r.vin, r.windowStart): r.n for r in window_distinct_count(df, 100).collect()}
    assert sizes.keys() == by_window.keys()
    for key, items in by_window.items():
        items.sort()
        assert [c for _, c in items] == list(range(1, len(items) + 1))
        assert sizes[key] == len(items)


def _plain(x: float) -> str:
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    if "." not in text:
        text += ".0"
    return text


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False).map(lambda v: round(v, 4)),
                min_size=1, max_size=50))
def test_doubles_render_as_shortest_plain_decimals(spark, values):
    from pyspark.sql import functions as F

    from eventloom.functions.render import plain_double

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d double")
    got = {r.i: r.t for r in df.select("i", plain_double(F.col("d")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert float(got[i]) == v
        assert got[i] == _plain(v), (v, got[i])


STEP = st.tuples(st.sampled_from(["a", "b", "HOT", None]), st.one_of(st.none(), st.integers(0, 50)),
                 st.one_of(st.none(), st.sampled_from([-50, -10, -5, 0, 5, 10, 50])))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STEP, min_size=1, max_size=60), st.integers(1, 20))
def test_clamped_level_equals_a_plain_loop_for_any_chunk_size(spark, steps, chunk):
    from eventloom.operators.running import bounded_running_total

    rows = [(i, vin, t, d) for i, (vin, t, d) in enumerate(steps)]
    df = spark.createDataFrame(rows, "step_id long, vin string, eventTime long, delta int")
    got = {r.step_id: r.level for r in bounded_running_total(df, rows_per_chunk=chunk).collect()}
    want, level = {}, {}
    for step_id, vin, t, d in sorted((r for r in rows if r[1] is not None and r[2] is not None),
                                     key=lambda r: (r[1], r[2], r[0])):
        level[vin] = min(100, max(0, level.get(vin, 50) + (d or 0)))
        want[step_id] = level[vin]
    assert got == want
