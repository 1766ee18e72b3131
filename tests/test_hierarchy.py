from sluice.operators import hierarchy


def test_deep_line_and_long_cycle(spark):
    line = [(0, None, 0)] + [(i, i - 1, 0) for i in range(1, 700)]
    ring = [(1000 + i, 1000 + (i + 1) % 5, 0) for i in range(5)]
    units = spark.createDataFrame(line + ring, "node_id bigint, parent_id bigint, sibling_pos int")
    walked = {r.node_id: (r.status, r.depth) for r in hierarchy.walk(units).collect()}
    assert walked[699] == ("root", 699)
    assert all(walked[1000 + i] == ("cycle", None) for i in range(5))
