"""Tests for the command-line interface. All posts in this module are synthetic."""

import json

import pytest
from pyspark.ml.linalg import Vectors

from postgrove import cli
from postgrove.jobs.reports import REPORTS
from postgrove.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    make_blobs,
    collect_rows,
    create_vector_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    return cli.main([str(argument) for argument in arguments])


def test_pipeline_from_capture_to_user_profile(tmp_path, capsys):
    input_dir, captured, corpus, features, clusters = (
        tmp_path / name for name in "abcde"
    )
    input_dir.mkdir()
    corpus.mkdir()
    (corpus / "old.csv").write_text("0,1,partita calcio\n")
    texts = (
        ["la partita di calcio"] * 8 + ["una ricetta della nonna"] * 6 + ["senzaparole"]
    )
    posts = [
        {"id": i, "text": text, "lang": "it", "user": {"id": 1, "name": "Vrel"}}
        for i, text in enumerate(texts)
    ]
    (input_dir / "lines").write_text("\n".join(map(json.dumps, posts)))

    assert run("capture", input_dir, captured, "--lines") == 0
    assert run("view", captured / "posts") == 0
    assert capsys.readouterr().out.count("Vrel:: ") == 14
    assert run("add-captures", captured / "posts", corpus) == 0
    assert run("features", corpus, features, "--num-features", 64) == 0
    assert run("cluster", "kmeans", features, clusters, "--k", 2, "--word-report") == 0
    assert len(list((clusters / "words").glob("prediction=*"))) == 2
    capsys.readouterr()
    assert run("classify-user", clusters / "predictions", 1) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|8|1|" in stdout and "|6|2|" in stdout

    assert run("features", corpus, features) == 1
    assert "already exists" in capsys.readouterr().err


@pytest.fixture(scope="module")
def profiled(spark, tmp_path_factory):
    """Return a directory containing a small ``corpus`` and its ``profile`` output in ``out``."""
    base_dir = tmp_path_factory.mktemp("profiled")
    posts = [
        f"{i},{i % 7},subject{i % 2} subject{i % 2} manner{i % 3}\n" for i in range(120)
    ]
    (base_dir / "corpus").write_text(
        "".join(posts) + "120,1,subject0 manner0 manner1 manner2\n"
    )
    assert run("profile", base_dir / "corpus", base_dir / "out", "--k", 2) == 0
    return base_dir


@pytest.mark.parametrize("report", REPORTS)
def test_report_runs_on_profile_predictions(spark, profiled, tmp_path, report):
    assert (
        run(
            "report",
            report,
            profiled / "out/predictions",
            "--save",
            tmp_path / "report",
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "report")).isEmpty()


def test_densify_accepts_quick_features(spark, profiled, tmp_path):
    assert run("quick-features", profiled / "corpus", tmp_path / "sparse") == 0
    assert run("densify", tmp_path / "sparse", tmp_path / "dense") == 0
    rows = spark.read.parquet(str(tmp_path / "dense")).collect()
    assert [len(row["values"]) for row in rows] == [20] * 121


def test_assign_uses_saved_model(spark, tmp_path):
    features_path = tmp_path / "features"
    model_path = tmp_path / "model"
    create_vector_table(spark, make_blobs()[0]).write.parquet(str(features_path))
    assert run("fit-slice", features_path, model_path, "--k", 4) == 0
    assert run("assign", model_path, features_path, tmp_path) == 0
    sizes = (
        spark.read.parquet(str(tmp_path / "predictions")).groupBy("prediction").count()
    )
    assert dict(collect_rows(sizes)) == dict.fromkeys(range(4), 30)


@pytest.mark.parametrize(
    ("command", "inputs", "written"),
    [
        ("vet-dumps", ["dump_records"], "quarantine"),
        ("cluster-dumps", ["dump_records"], "dump=*/predictions"),
        ("cluster-slices", ["post_features"], "complete/predictions"),
        ("stream-clean", ["stream_messages"], "batch=0"),
        ("stream-assign", ["stream_messages", "clustered_posts"], "batch=0"),
        ("stream-volume", ["stream_messages"], "changes/batch=0"),
        ("stream-words", ["stream_messages"], "changes/batch=0"),
        ("stream-archive", ["stream_messages"], "changes/batch=0"),
        ("stream-profiles", ["clustered_posts"], "changes/batch=0"),
        ("stream-centres", ["post_features", "clustered_posts"], "batch=0"),
    ],
)
def test_command_writes_output_table(
    spark, data_dir, tmp_path, command, inputs, written
):
    assert (
        run(command, *(table_path(data_dir, name) for name in inputs), tmp_path / "out")
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "out" / written)).isEmpty()


def test_report_and_cluster_accept_third_party_schema(spark, tmp_path):
    path = tmp_path / "table"
    options = ["--user-column", "_c1", "--tokens-column", "words"]
    rows = [
        (1, ["b", "a"], Vectors.dense([1.0, 0.0]), 0),
        (None, ["c", "c"], Vectors.sparse(2, [0], [3.0]), 0),
        *[(2, ["z"], Vectors.sparse(2, [1], [2.0]), 4)] * 2,
    ]
    columns = ["_c1", "words", "features", "prediction"]
    spark.createDataFrame(rows, columns).write.parquet(str(path))
    assert run("report", "summary", path, "--save", tmp_path / "summary", *options) == 0
    expected = [(0, 2, 1, "c a b", 2.0, (1 / 5 + 9 / 13) / 2), (4, 2, 1, "z", 0.0, 1.0)]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "summary"))), expected
    )

    lda_args = [
        "cluster",
        "lda",
        path,
        tmp_path,
        "--k",
        2,
        "--max-iter",
        2,
        "--word-report",
    ]
    assert run(*lda_args, *options) == 0
    predictions = spark.read.parquet(str(tmp_path / "predictions"))
    assert predictions.columns == [*columns, "share"]


def test_corpus_is_lemmatized_without_a_lexicon(spark, tmp_path):
    corpus = tmp_path / "posts.csv"
    corpus.write_text("1,1,gardens and stories\n2,1,garden story\n")
    assert run("features", corpus, tmp_path / "features") == 0
    tokens = collect_rows(
        spark.read.parquet(str(tmp_path / "features")).select("tokens")
    )
    assert tokens == [(["garden", "story"],)] * 2
    assert run("lexicon", corpus, tmp_path / "lexicon") == 0
    lexicon = dict(collect_rows(spark.read.parquet(str(tmp_path / "lexicon"))))
    assert lexicon == {"gardens": "garden", "stories": "story"}


def test_import_and_validation_accept_csv_dumps(spark, tmp_path, capsys):
    dump = tmp_path / "dump.csv"
    dump.write_text('1,1,"two\nlines"\nbroken\n')
    assert run("import-csv", dump, tmp_path / "imported") == 0
    assert run("vet-dumps", dump, tmp_path / "vetted", "--csv") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "dump.csv|1|1|" in stdout and "|dump.csv|fields|1|" in stdout


def test_catalog_query_result_can_be_saved(spark, data_dir, tmp_path):
    assert run("query", "cluster_sizes", data_dir, "--save", tmp_path / "sizes") == 0
    shares = [
        row.share for row in spark.read.parquet(str(tmp_path / "sizes")).collect()
    ]
    assert sum(shares) == pytest.approx(1)


@pytest.mark.parametrize(
    "arguments",
    [
        ["cluster", "dbscan", "in", "out"],
        ["classify-user", "in", "me"],
        ["query", "none", "in"],
    ],
)
def test_invalid_arguments_exit_with_usage(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
    assert "usage:" in capsys.readouterr().err
