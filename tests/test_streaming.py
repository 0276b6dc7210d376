"""Tests for streaming jobs across micro-batches, restarts and crash recovery.

All messages written here are synthetic.
"""

import gzip
import json
import queue
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, unix_millis

from postgrove.clustering.centre_table import CentreTable
from postgrove.plans import capture as capture_queries
from postgrove.plans import inputs, streams_sql
from postgrove.plans.shared_sql import MESSAGES
from postgrove.sources import folders
from postgrove.sources.messages import stream_lines
from postgrove.sources.tables import (
    SCHEMAS,
    create_local_table,
    stream_parquet,
    table_path,
)
from postgrove.streaming import archive, centres, enrich, trends
from postgrove.streaming.capture import capture
from postgrove.streaming.profiles import track_profiles
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    create_vector_table,
)


@pytest.fixture
def with_outage(spark, data_dir, tmp_path, monkeypatch):
    """Run ``job(stream, output)`` on a table split randomly into two micro-batches.

    The job crashes after writing the first batch, before Spark commits it to the checkpoint,
    and is then restarted.
    """

    def run(job, table_name="stream_messages"):
        table = pq.read_table(table_path(data_dir, table_name))
        input_dir = tmp_path / "inbox"
        first, second = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 2
        )
        write_batch = folders.write_batch_once

        def write_and_crash(*args):
            write_batch(*args)
            raise RuntimeError("crash")

        def start_job():
            return job(
                stream_parquet(spark, str(input_dir), SCHEMAS[table_name]),
                str(tmp_path / "out"),
            )

        input_dir.mkdir()
        pq.write_table(table.take(first), input_dir / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(folders, "write_batch_once", write_and_crash)
            start_job()
        pq.write_table(table.take(second), input_dir / "second.parquet")
        return start_job()

    return run


def read_capture_files(output_dir):
    """Map each capture file's path to its decompressed lines."""
    files = (output_dir / "posts").glob("batch=*/*.gz")
    return {
        file: gzip.decompress(file.read_bytes()).decode().split("\n")[:-1]
        for file in files
    }


def test_capture_writes_raw_payloads_exactly_once(with_outage, duck, tmp_path):
    progress = []
    folder = with_outage(
        lambda stream, output: capture(stream, output, report=progress.append)
    )
    posts = duck.execute(f"WITH {MESSAGES} SELECT payload FROM live").fetchall()
    ((n_messages,),) = duck.execute("SELECT count(*) FROM stream_messages").fetchall()
    files = read_capture_files(tmp_path / "out")
    assert Counter((line,) for lines in files.values() for line in lines) == Counter(
        posts
    )
    expected_manifest = [
        (file.name, len(lines), file.stat().st_size) for file, lines in files.items()
    ]
    assert_same_rows(collect_rows(folder.manifest()), expected_manifest)
    assert folder.quarantine.read().count() == n_messages - len(posts)
    assert 0 < progress[0] < progress[1] == len(posts)


def test_capture_batch_replay_is_idempotent(spark, tmp_path):
    def crash(n_posts):
        raise RuntimeError("crash")

    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "lines").write_text('{"id":1,"text":"a"}\n' * 2)
    with pytest.raises(StreamingQueryException, match="crash"):
        capture(stream_lines(spark, str(input_dir)), output_dir, report=crash)
    progress = []
    for _ in range(2):
        folder = capture(
            stream_lines(spark, str(input_dir)), output_dir, report=progress.append
        )
    assert (folder.posts().count(), progress) == (2, [2])


def test_capture_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    progress = queue.Queue()
    input_dir.mkdir()
    stream_df = stream_lines(spark, str(input_dir))
    post_df = spark.range(1, numPartitions=1).select(lit('{"id":1,"text":"a"}'))
    with ThreadPoolExecutor(1) as pool:
        options = {"interval": "1 second", "report": progress.put}
        future = pool.submit(capture, stream_df, str(tmp_path / "out"), **options)
        try:
            for n_posts in (1, 2):
                post_df.write.mode("append").text(str(input_dir))
                assert progress.get(timeout=120) == n_posts
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().n_posts() == 2


def test_capture_rolls_files_near_target_size(spark, tmp_path):
    rng = random.Random(0)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    posts = [
        json.dumps({"id": i, "text": rng.randbytes(40).hex()}) for i in range(4000)
    ]
    (input_dir / "lines").write_text("\n".join(posts))
    capture(
        stream_lines(spark, str(input_dir)), str(tmp_path / "out"), file_bytes=30_000
    )
    sizes = sorted(file.stat().st_size for file in read_capture_files(tmp_path / "out"))
    assert len(sizes) > 3 and all(24_000 < size < 36_000 for size in sizes[1:])


@pytest.mark.parametrize("fill_files", [False, True])
def test_files_stay_near_target_size_when_post_length_increases(
    spark, tmp_path, fill_files
):
    rng = random.Random(0)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    texts = ["ok"] * 1000 + [rng.randbytes(140).hex() for _ in range(2000)]
    posts = [json.dumps({"id": 1000 + i, "text": text}) for i, text in enumerate(texts)]
    (input_dir / "lines").write_text("\n".join(posts))
    options = {"file_bytes": 30_000, "fill_files": fill_files, "final": True}
    capture(stream_lines(spark, str(input_dir)), str(tmp_path / "out"), **options)
    files = read_capture_files(tmp_path / "out")
    assert all(
        24_000 < size < 33_000 for size in sorted(f.stat().st_size for f in files)[1:]
    )
    assert sorted(line for lines in files.values() for line in lines) == posts


def append_messages_to_stream(spark, input_dir, message_ids, **fields):
    """Append messages timestamped a second apart from noon and return a stream of ``input_dir``."""
    base_time = datetime(2024, 3, 4, 12, microsecond=900_000, tzinfo=UTC)
    rows = [
        (
            n,
            base_time + timedelta(seconds=n),
            json.dumps({"id": n, "text": "a", **fields}),
        )
        for n in message_ids
    ]
    create_local_table(spark, rows, SCHEMAS["stream_messages"]).write.mode(
        "append"
    ).parquet(str(input_dir))
    return stream_parquet(spark, str(input_dir), SCHEMAS["stream_messages"])


@pytest.mark.usefixtures("as_if_large")
def test_capture_fills_files_across_batches_and_recovers_from_partial_commit(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    original_move = folders.move
    options = {"max_posts_per_file": 4, "fill_files": True}

    def simulate_partial_move(session, source, target):
        original_move(session, source, target)
        if target.endswith("posts/batch=4"):
            next(output_dir.glob("posts/batch=4/*.gz")).write_bytes(
                b"cut off for the test"
            )
            raise OSError("crash")

    assert (
        capture(
            append_messages_to_stream(spark, input_dir, [1, 0]),
            str(output_dir),
            **options,
        ).n_posts()
        == 0
    )
    folder = capture(
        append_messages_to_stream(spark, input_dir, [4, 3, 2]),
        str(output_dir),
        **options,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(folders, "move", simulate_partial_move)
        capture(
            append_messages_to_stream(spark, input_dir, range(12, 4, -1)),
            str(output_dir),
            **options,
        )
    assert folder.posts().count() == folder.n_posts() == 4
    capture(
        append_messages_to_stream(spark, input_dir, [13]),
        str(output_dir),
        **options,
        final=True,
    )

    suffixes = [
        "120000-120003-1",
        "120004-120007-2",
        "120008-120011-3",
        "120012-120013-4",
    ]
    file_names = [f"posts-20240304-{suffix}.json.gz" for suffix in suffixes]
    rows = sorted(
        collect_rows(folder.posts().select("file_name", "post_id")),
        key=lambda row: row[0],
    )
    assert rows == [(file_names[n // 4], n) for n in range(14)]
    assert sorted(collect_rows(folder.manifest().drop("n_bytes"))) == list(
        zip(file_names, [4, 4, 4, 2])
    )
    assert not [
        *output_dir.glob("posts/batch=4.*/open"),
        *output_dir.glob("posts/batch=6/open"),
    ]
    with pytest.raises(ValueError, match="started with fill_files=True"):
        capture(append_messages_to_stream(spark, input_dir, []), str(output_dir))


def test_hourly_volume_prunes_state_partitions_to_batch_dates(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    far_future_ms = 10**15 // 3_600_000 * 3_600_000
    append_messages_to_stream(
        spark, input_dir, [1, 1], timestamp_ms=str(far_future_ms + 1)
    )
    trends.track_hourly_volume(
        append_messages_to_stream(spark, input_dir, [1, 2], timestamp_ms="5"),
        str(output_dir),
    )
    for file in output_dir.glob("seen/changes/*/part=[1-9]*/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    stream_df = append_messages_to_stream(spark, input_dir, [2, 3], timestamp_ms="6")
    volume_df = trends.track_hourly_volume(stream_df, str(output_dir))
    rows = collect_rows(volume_df.withColumn("hour_start", unix_millis("hour_start")))
    assert sorted(rows) == [(0, None, 4, 3, 4), (far_future_ms, None, 2, 1, 0)]


def test_manifest_query_lists_every_post_with_its_file(spark, data_dir, duck):
    rows = capture_queries.capture_manifest(spark, data_dir, max_posts=30).collect()
    posts = duck.execute(f"WITH {MESSAGES} SELECT post_id FROM live").fetchall()
    assert Counter(row[:1] for row in rows) == Counter(posts)
    entry_counts = Counter(row[1:] for row in rows)
    assert len(entry_counts) == len({row.file_name for row in rows}) > 1
    for (_, n_posts, n_bytes), n_rows in entry_counts.items():
        assert n_rows == n_posts <= 30 and n_bytes > 0


def test_post_cleaning_recovers_from_crash(with_outage, cleaner, duck):
    cleaned_df = with_outage(
        lambda stream, output: enrich.clean_messages(stream, output, cleaner)
    )
    assert_matches_sql(
        inputs.tokens_as_text(cleaned_df), duck, streams_sql.STREAM_CLEAN_POSTS
    )


def test_hourly_volume_recovers_from_crash(with_outage, duck):
    volume_df = with_outage(trends.track_hourly_volume)
    assert_matches_sql(volume_df, duck, streams_sql.STREAM_HOURLY_VOLUME)


def test_daily_word_counts_recover_from_crash(with_outage, cleaner, duck):
    counts_df = with_outage(
        lambda stream, output: trends.track_daily_words(stream, output, cleaner)
    )
    assert_matches_sql(
        trends.daily_top_words(counts_df), duck, streams_sql.STREAM_DAILY_TOP_WORDS
    )


def test_archive_recovers_from_crash(spark, data_dir, with_outage, duck, tmp_path):
    archive.initialize_archive(
        inputs.captured_posts(spark, data_dir), str(tmp_path / "out")
    )
    merged_df = with_outage(archive.archive_messages)
    assert_matches_sql(merged_df, duck, streams_sql.STREAM_ARCHIVE_MERGE)


def test_profiles_recover_from_crash(data_dir, with_outage):
    posts = read_stored_rows(data_dir, "clustered_posts")
    expected = []
    for user in {post["user_id"] for post in posts} - {None}:
        counts = Counter(
            sorted(post["prediction"] for post in posts if post["user_id"] == user)
        )
        expected.append((user, counts.total(), len(counts), *counts.most_common(1)[0]))
    profiles_df = with_outage(track_profiles, "clustered_posts")
    assert_same_rows(collect_rows(profiles_df.drop("counts")), expected)


def test_streaming_centres_equal_cumulative_cluster_means(spark, tmp_path):
    initial_df = create_vector_table(
        spark, [[0, 1], [0, 3], [50, 0], [0, 90]], [2, 2, 5, 7]
    )
    initial_centres = CentreTable(initial_df).load()
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    for batch in ([[0, 8], [52, 0]], [[4, 4]], None):
        if batch:
            create_vector_table(spark, batch).write.mode("append").parquet(input_dir)
        stream_df = stream_parquet(spark, input_dir, SCHEMAS["post_features"])
        latest_centres = centres.track_centres(stream_df, output_dir, initial_centres)
    np.testing.assert_allclose(latest_centres.matrix.T, [[1, 4], [51, 0], [0, 90]])
    expected = [(2, 4, 2, 38.0, 5.0), (5, 2, 1, 2.0, 1.0), (7, 1, 0, 0.0, 0.0)]
    assert_same_rows(
        collect_rows(
            centres.compute_centre_changes(spark, initial_centres, latest_centres)
        ),
        expected,
    )


def test_decay_downweights_previous_centres(spark):
    initial_centres = CentreTable(
        create_vector_table(spark, [[1, 0]] * 3, [0] * 3)
    ).load()
    updated_centres = centres.update_centres(
        initial_centres, create_vector_table(spark, [[6, 0]]), decay=0.5
    )
    np.testing.assert_allclose(updated_centres.matrix.T, [[3, 0]])
