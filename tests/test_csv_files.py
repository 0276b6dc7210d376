"""Tests for reading CSV files across input splits. All records, valid or not, are synthetic."""

import csv
import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from postgrove.jobs.corpus import REJECTED_LINES, count_imported_rows, import_csv
from postgrove.jobs.features import run_feature_job
from postgrove.sources import csv_files
from postgrove.sources.csv_files import read_posts
from tests.support import read_csv_line_by_line, collect_rows

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
LINES = [
    *[
        '1,2,"opens',
        '3,,"',
        '4,5,"""',
        'closes"',
        '"',
        'a ""pair""',
        "",
        "plain words",
        "x\ry",
    ],
    *[
        "6,7,whole",
        '"8","","quoted, ""too"""',
        "9,9,",
        '1,2,"a"b',
        'x,y,"bad ids',
        "1,2,a,b",
    ],
    '99999999999999999999,1,"too large',
]


def count_import_outcomes(imported):
    df = imported.posts.unionByName(
        imported.quarantine.drop("reason"), allowMissingColumns=True
    )
    return Counter((file.rpartition("/")[2], *rest) for file, *rest in df.collect())


@pytest.mark.parametrize("split_bytes", [23, 200, 10**6])
def test_import_is_independent_of_split_size(spark, tmp_path, configure, split_bytes):
    rng = random.Random(split_bytes)
    input_dir = tmp_path / "files"
    contents = {
        name: "".join(
            line + rng.choice(["\n", "\r\n"]) for line in rng.choices(lines, k=60)
        )
        for name, lines in {"mixed.csv": LINES, "quotes.csv": LINES[:6]}.items()
    }
    contents["long.csv"] = (
        '1,1,"' + "2,2,inner\r\n" * 30 + 'end"\n3,3,"unclosed\n' + "4,4,a\n" * 9
    )
    input_dir.mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())
    configure(SPLIT_BYTES, split_bytes)
    expected = [
        (name, *row)
        for name in contents
        for row in read_csv_line_by_line(contents[name])
    ]
    assert count_import_outcomes(
        import_csv(spark, str(input_dir), str(tmp_path / "out"))
    ) == Counter(expected)


@pytest.mark.parametrize("batch_lines", [1, 3, 50])
def test_import_is_independent_of_arrow_batch_size(
    spark, tmp_path, configure, batch_lines
):
    rng = random.Random(batch_lines)
    lines = [*LINES, *['3,,"'] * 4, '1,2,"è, 😀"', 'a,"b"']
    content = "".join(
        line + rng.choice(["\n", "\r\n"]) for line in rng.choices(lines, k=600)
    )
    (tmp_path / "a.csv").write_bytes(content.encode())
    configure(SPLIT_BYTES, 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    imported = import_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
    assert count_import_outcomes(imported) == Counter(
        ("a.csv", *row) for row in read_csv_line_by_line(content)
    )


def test_record_spanning_boundary_rescans_only_affected_splits(
    spark, tmp_path, configure
):
    plain_line, sc = "1,2,plain\n", spark.sparkContext
    (tmp_path / "a.csv").write_text(plain_line * 10 + '3,4,"a\nb"\n' + plain_line * 189)
    configure(SPLIT_BYTES, 100)
    sc.setJobGroup(tmp_path.name, "read twenty splits")
    try:
        text_counts = Counter(
            row.text for row in read_posts(spark, str(tmp_path)).collect()
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert text_counts == {"plain": 199, "a\nb": 1}
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = filter(
        None, map(tracker.getStageInfo, {i for job in jobs for i in job.stageIds})
    )
    assert 20 <= sum(stage.numCompletedTasks for stage in stages) < 2 * 20 + 10


@pytest.fixture
def lines_read(spark, monkeypatch):
    """Return a callable that reports the total number of lines read across all file scans."""
    observations = []
    original_lines = csv_files._LineScan.lines

    def observe_lines(*arguments):
        observations.append(Observation())
        return original_lines(*arguments).observe(
            observations[-1], count("*").alias("n")
        )

    monkeypatch.setattr(csv_files._LineScan, "lines", observe_lines)
    return lambda: sum(observation.get["n"] for observation in observations)


def test_single_split_files_are_read_once(spark, tmp_path, lines_read):
    for name in ("a.csv", "b.csv", "c.csv"):
        (tmp_path / name).write_text('1,,"a\nb"\n1,,"a\nb"\n2,3,\n')
    post_counts = Counter(collect_rows(read_posts(spark, str(tmp_path))))
    assert post_counts == {(1, None, "a\nb"): 6, (2, 3, None): 3}
    assert lines_read() == 15


def test_split_boundaries_between_records_are_resolved_at_next_quote(
    spark, tmp_path, configure, lines_read
):
    (tmp_path / "a.csv").write_text('1,2,plain\n3,4,"a,b"\n' * 500)
    configure(SPLIT_BYTES, 1000)
    text_counts = Counter(
        row.text for row in read_posts(spark, str(tmp_path)).collect()
    )
    assert text_counts == {"plain": 500, "a,b": 500}
    assert 1000 < lines_read() <= 1000 + 2 * 9


@pytest.mark.parametrize("n_tasks", [2, 1000])
def test_import_is_independent_of_partition_count(spark, tmp_path, configure, n_tasks):
    rng = random.Random(n_tasks)
    input_dir = tmp_path / "caffè 100%"
    lines = [*LINES[:6], *rng.choices(LINES, k=6)]
    contents = {
        f"{n}.csv": "".join(f"{line}\n" for line in rng.choices(lines, k=n))
        for n in range(40)
    }
    contents["wide.csv"] = '1,1,"' + "a" * 300 + "\n" + "b" * 300 + '"\n2,,\n'
    input_dir.mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())
    configure(SPLIT_BYTES, 100)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.files.maxPartitionNum", n_tasks)
    expected = [
        (name, *row)
        for name in contents
        for row in read_csv_line_by_line(contents[name])
    ]
    assert count_import_outcomes(
        import_csv(spark, str(input_dir), str(tmp_path / "out"))
    ) == Counter(expected)


def test_empty_directory_and_empty_file_return_no_posts(spark, tmp_path):
    assert collect_rows(read_posts(spark, str(tmp_path))) == []
    (tmp_path / "a.csv").touch()
    assert collect_rows(read_posts(spark, str(tmp_path), header=True)) == []


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'1,2,caff\xe8\n3,4,"\xff\n\xed\xa0\x80"\n')
    expected = [(1, 2, "caff\ufffd"), (3, 4, "\ufffd\n\ufffd")]
    assert collect_rows(read_posts(spark, str(tmp_path))) == expected


def test_malformed_lines_are_quarantined_and_counted(spark, tmp_path):
    content = 'id,user,text\r\n1,5,"unclosed\r\n2,5,kept\r\n6,5,a,b,c\n\n'
    content += '3,,"two\r\nlines"\r\n4,5,\r\n'
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content.encode()))
    imported = import_csv(spark, str(tmp_path / "a.csv.gz"), str(tmp_path / "out"))
    expected_posts = [(2, 5, "kept"), (3, None, "two\r\nlines"), (4, 5, None)]
    assert collect_rows(imported.posts.drop("file")) == expected_posts
    rejected = {"id,user,text": "ids", '1,5,"unclosed': "fields", "6,5,a,b,c": "fields"}
    assert dict(collect_rows(imported.quarantine.drop("file"))) == rejected | {
        "": "blank"
    }
    assert collect_rows(count_imported_rows(imported).drop("file")) == [(3, 4)]


def test_stdlib_csv_output_round_trips_across_partitions(spark, tmp_path, configure):
    rows = [
        (i, 7, ["plain", 'a, "b"', "one\r\ntwo\nthree\r", None][i % 4])
        for i in range(500)
    ]
    with open(tmp_path / "posts.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "user", "text"), *rows])
    configure(SPLIT_BYTES, "1000")
    posts = read_posts(spark, str(tmp_path), header=True)
    configure(SPLIT_BYTES, "777")
    assert posts.rdd.getNumPartitions() > 5
    assert sorted(collect_rows(posts)) == rows


def test_feature_job_quarantines_malformed_lines(spark, cleaner, tmp_path, caplog):
    (tmp_path / "posts.csv").write_text("1,1,partita\nx,y,junk text\n2,1,calcio")
    output = str(tmp_path / "out")
    run_feature_job(spark, str(tmp_path / "posts.csv"), output, cleaner)
    assert sorted(collect_rows(spark.read.parquet(output).select("post_id"))) == [
        (1,),
        (2,),
    ]
    assert (
        spark.read.parquet(f"{output}/{REJECTED_LINES}").first().rejected_line
        == "x,y,junk text"
    )
    assert "set 1 malformed lines aside" in caplog.text
