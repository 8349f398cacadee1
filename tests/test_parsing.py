"""Strict parsing of edge and item lines."""

from tally.sources.edge_text import edge_file_report, parse_edge_lines, scan_edge_lines
from tally.sources.item_text import item_line_quarantine, parse_item_lines


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def test_edge_line_shapes(spark):
    # made-up lines, many deliberately malformed
    cases = {
        "1, 2": True,
        " +7 ,\t-0003\r": True,
        "x,y": False,
        "3,": False,
        "1,2,3": False,
        "": False,
        "   ": False,
        "1;2": False,
        "1.0,2": False,
        "0x1,2": False,
        "nan,1": False,
        "１,2": False,
        "1,2\x00": False,
        "99999999999999999999,1": False,
        "-9223372036854775808,9223372036854775807": True,
        "1_000,2": False,
        "# comment": False,
        "src,dst": False,
    }
    rows = [("f", i, line) for i, line in enumerate(cases)]
    got = {r.line: r.valid for r in parse_edge_lines(lines_df(spark, rows)).collect()}
    assert got == cases


def test_file_rejected_whole(spark):
    # made-up files: "b" holds corrupted lines
    rows = [("a", 1, "1,2"), ("a", 2, "2,3"), ("b", 1, "1,2"), ("b", 2, "oops"), ("b", 3, ""), ("c", 1, "5,5")]
    for min_chunk in (200_000, 1):
        edges, rejected = scan_edge_lines(lines_df(spark, rows), min_chunk=min_chunk)
        assert sorted((r.file_name, r.line_no, r.src, r.dst) for r in edges.collect()) == [
            ("a", 1, 1, 2),
            ("a", 2, 2, 3),
            ("c", 1, 5, 5),
        ]
        assert [(r.file_name, r.first_bad_line, r.n_bad) for r in rejected.collect()] == [("b", 2, 2)]
    rep = {r.file_name: (r.n_lines, r.n_bad, r.first_bad_line, r.loadable) for r in edge_file_report(lines_df(spark, rows)).collect()}
    assert rep == {"a": (2, 0, None, True), "b": (3, 2, 2, False), "c": (1, 0, None, True)}


def test_item_reasons(spark):
    # made-up item lines, most of them malformed on purpose
    rows = [
        (1, None, "42"),
        (2, None, " +7\r"),
        (3, None, ""),
        (4, None, " \t "),
        (5, None, "12345678901234567890"),
        (6, None, "1e3"),
        (7, None, "NaN"),
        (8, None, "1 2"),
        (9, None, "٣"),
        (10, None, "-0"),
    ]
    df = spark.createDataFrame(rows, "seq BIGINT, received_at TIMESTAMP, line STRING")
    parsed = {r.seq: (r.item, r.reason) for r in parse_item_lines(df).collect()}
    assert parsed == {
        1: (42, None),
        2: (7, None),
        3: (None, "blank"),
        4: (None, "blank"),
        5: (None, "overflow"),
        6: (None, "not_integer"),
        7: (None, "not_integer"),
        8: (None, "not_integer"),
        9: (None, "not_integer"),
        10: (0, None),
    }
    assert item_line_quarantine(df).count() == 7


def test_text_files_keep_exact_line_numbers_across_splits(spark, tmp_path):
    from tally.sources.edge_text import read_edge_text

    # made-up edge files; one line of bad.txt is corrupted on purpose
    good = [f"{i},{i + 1}" for i in range(1, 400)]
    bad = [f"{i},{i * 2}" for i in range(1, 300)]
    bad[137] = "not an edge"
    (tmp_path / "good.txt").write_text("\n".join(good) + "\n")
    (tmp_path / "bad.txt").write_text("\n".join(bad) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = read_edge_text(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 4
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
        edges, rejected = scan_edge_lines(lines)
        rej = [(r.file_name.rsplit("/", 1)[-1], r.first_bad_line) for r in rejected.collect()]
        n_edges = edges.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {**{("good.txt", i + 1): t for i, t in enumerate(good)}, **{("bad.txt", i + 1): t for i, t in enumerate(bad)}}
    assert rej == [("bad.txt", 138)]
    assert n_edges == len(good)
