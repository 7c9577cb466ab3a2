"""Tests for text ingestion and the CLI. All input is synthetic; malformed lines are intentional."""

import gzip

import pytest

from coverpoint import MalformedPoints, Table, read_points
from coverpoint.__main__ import main
from coverpoint.functions.parsing import parse_lines
from coverpoint.plans import ingest, streams
from coverpoint.runtime import create_small_df
from coverpoint.sources import text
from coverpoint.sources.tables import SCHEMAS
from tests.helpers import assert_rows_equal, get_query_plan
from tests.test_worked_examples import CLUSTERS


def test_point_ids_follow_file_and_line_order_across_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    (tmp_path / "a b.csv").write_text("".join(f"{n}, -{n}.5\n" for n in range(500)))
    (tmp_path / "a!.csv").write_bytes(b"500,\t-500.5\r\n501,-5.015e2")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"+502.,-502.5\n"))
    assert_rows_equal(
        read_points(spark, str(tmp_path)), [(n, [n, -n - 0.5]) for n in range(503)]
    )


def test_long_line_is_not_truncated(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",".join(map(str, range(50_000))))
    assert read_points(spark, str(tmp_path)).first().coords == list(range(50_000))


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("x,y\n1,2\n", 'such as "x,y"'),
        ("1,2\n\n3,4\n", 'such as ""'),
        ("1,2,\n", 'such as "1,2,"'),
        ("1,2\n1,inf\n1e999,0\n", "2 lines are not"),
        ("1,2\n1,2,3\n", "mix dimensions from 2 to 3"),
    ],
)
def test_rejects_dataset_with_malformed_lines(spark, tmp_path, content, message):
    (tmp_path / "points.csv").write_text(content)
    with pytest.raises(MalformedPoints, match=message):
        read_points(spark, str(tmp_path))


def test_landing_preserves_line_order_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = (
        spark.range(3000)
        .repartition(5)
        .selectExpr(
            "id AS line_id",
            "'set' AS dataset",
            "'long.csv' AS file_name",
            "string(id) AS line_text",
        )
    )
    text.land_lines(lines, str(tmp_path))
    assert len(list(tmp_path.rglob("part-*"))) > 1
    points = read_points(spark, text.landed_dataset_path(str(tmp_path), "set"))
    assert_rows_equal(points, [(n, [n]) for n in range(3000)])


def test_long_dataset_and_file_names_stay_distinct_and_ordered(spark, tmp_path):
    name_a, name_b = ("é" * 150 + suffix for suffix in "ab")
    rows = [
        (0, name_a, name_b, "2"),
        (1, name_a, name_a, "1"),
        (2, name_b, "n" * 5000, "3"),
    ]
    lines = create_small_df(spark, rows, SCHEMAS["point_lines"])
    lines.write.parquet(f"{tmp_path}/point_lines.parquet")
    expected = [(name_a, 0, [1]), (name_a, 1, [2]), (name_b, 0, [3])]
    assert_rows_equal(ingest.read_points(spark, str(tmp_path)), expected)
    runs = ingest.cluster_text_files(spark, str(tmp_path)).select(
        "dataset", "ok", "n_points"
    )
    assert_rows_equal(runs, [(name_a, True, 2), (name_b, True, 1)])
    files = streams.stream_ingest_point_files(spark, str(tmp_path))
    assert_rows_equal(
        files.select("dataset", "file_name"), lines.select("dataset", "file_name")
    )


def test_classify_lines_parses_each_line_once(spark):
    lines = spark.range(9).selectExpr("'set' AS dataset", "string(id) AS line_text")
    assert "split(" in get_query_plan(parse_lines(lines))
    assert "split(" not in get_query_plan(text.classify_lines(lines))


def test_cli_prints_report_and_saves_centers(spark, tmp_path, capsys):
    path = tmp_path / "points.txt"
    path.write_text("\n".join(f"{x}, {y}" for x, y in CLUSTERS.coords))
    assert main([str(path), "3", "2", "1", "--save", f"{tmp_path}/centers"]) == 0
    report = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert (
        report.items()
        >= {"path": str(path), "n_points": "16", "k": "3", "n_guesses": "1"}.items()
    )
    assert float(report["objective"]) == pytest.approx(1.562050)
    assert report.keys() >= {"load_ms", "coreset_ms", "solve_ms", "score_ms"}
    assert_rows_equal(
        Table(spark, f"{tmp_path}/centers").latest().select("id"), [(0,), (5,), (9,)]
    )


@pytest.mark.parametrize(
    "numbers", ["3 2", "3 2 x", "1.5 2 1", "0 2 1", "3 -1 1", "3 2 0"]
)
def test_cli_rejects_invalid_arguments(numbers):
    with pytest.raises(SystemExit, match="2"):
        main(["points.txt", *numbers.split()])


def test_cli_reports_empty_or_missing_input(spark, tmp_path, capsys):
    (tmp_path / "empty.txt").touch()
    for name, message in ("empty.txt", "there are no points"), (
        "missing.txt",
        "does not exist",
    ):
        assert main([f"{tmp_path}/{name}", "1", "0", "1"]) == 1
        assert message in capsys.readouterr().err
