"""Tests for running the operators from the command line."""

from postgrove.llm.__main__ import main
from postgrove.llm.queries import read_table

# Synthetic chat records: two layouts and one truncated line.
LINES = [
    '{"prompt": "ping", "completion": "pong"}',
    '{"conversations": [{"from": "human", "value": "ping"}, {"from": "gpt", "value": "pong"}]}',
    '{"prompt": ',
]


def test_formats_chat_files_without_dropping_lines(spark, tmp_path):
    (source := tmp_path / "chats.jsonl").write_text("\n".join(LINES))
    assert main(["formatted_chats", str(source), output := str(tmp_path / "out")]) == 0
    text = "<|im_start|>user<|im_sep|>ping<|im_end|><|im_start|>assistant<|im_sep|>pong<|im_end|>"
    output_rows = spark.read.parquet(output).select("record", "formatted").collect()
    assert dict(output_rows) == dict(zip(LINES, [text, text, None]))


def test_does_not_overwrite_existing_output(spark, sample_dir, tmp_path, capsys):
    command = ["benchmark_leaks", sample_dir, output := str(tmp_path / "out")]
    assert [main(command), main(command)] == [0, 1]
    assert "already exists" in capsys.readouterr().err
    assert (
        spark.read.parquet(output).count()
        == read_table(spark, sample_dir, "documents").count()
    )
