"""Fuzz tests for text functions and parsers against the Python standard library."""

import csv
import io
import json
import random
import re
import string

from pyspark.sql.functions import col

from postgrove.functions import text
from postgrove.sources import csv_files, csv_posts
from postgrove.sources.messages import parse_messages
from postgrove.sources.tables import SCHEMAS, create_local_table
from tests.support import collect_rows

CSV_FRAGMENTS = [*'",\\\r\n\t\0 #a1', '""', "\r\n", "\u00a0", "\u2028", "\ufeff", "😀"]


def random_strings(pieces, n=5000, most_pieces=9):
    rng = random.Random(0)
    return [
        "".join(rng.choices(pieces, k=rng.randint(1, most_pieces))) for _ in range(n)
    ]


def test_normalization_and_tokenization_match_python(spark):
    pieces = [
        *" \n\t\u00a0\u2003\u0085@@_-./:'’",
        *"aZèΣΑİßǅ\u0307²٣ｱ😀",
        *("http://", "httpss://", "a.b/", " @"),
    ]
    df = create_local_table(spark, list(zip(random_strings(pieces))), "text string")
    result_df = df.select("text", text.normalize(col("text")), text.words(col("text")))
    for original, normalized, words in result_df.collect():
        without_links = re.sub(text.LINK, "", original)
        lowercased = re.sub(r"\s@[\w-]+", "", without_links).lower()
        assert normalized == "".join(
            c for c in lowercased if c not in string.punctuation
        ), original
        assert words == re.findall(r"\w+", original.lower())


def test_csv_round_trip(spark, tmp_path):
    rows = [(i, 1, value) for i, value in enumerate(random_strings(CSV_FRAGMENTS))]
    path = str(tmp_path / "corpus")
    csv_posts.write_posts(create_local_table(spark, rows, SCHEMAS["posts"]), path)
    assert sorted(collect_rows(csv_files.read_posts(spark, path))) == rows


def test_parses_records_from_python_csv_writer(spark, tmp_path):
    rows = [(i, -i, value) for i, value in enumerate(random_strings(CSV_FRAGMENTS))]
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if row[0] % 2 else csv.QUOTE_MINIMAL
        ).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    parsed_df = csv_posts.parse_records(
        create_local_table(spark, list(zip(records)), "csv_record string")
    )
    assert sorted(collect_rows(csv_posts.select_valid_posts(parsed_df))) == rows
    (tmp_path / "posts.csv").write_bytes("".join(f"{r}\r\n" for r in records).encode())
    assert sorted(collect_rows(csv_files.read_posts(spark, str(tmp_path)))) == rows


def expected_outcome(payload):
    try:
        message = json.loads(payload)
    except ValueError:
        return "unreadable"
    if not isinstance(message, dict):
        return "unreadable"
    if type(message.get("id")) is int and isinstance(message.get("text"), str):
        return message["id"], message["text"]
    return "not_post"


def test_mutated_messages_match_python_json_parser(spark):
    valid_json = (
        '{"id":105,"text":"a \\"b\\" \\u00e8","user":{"id":2,"name":"n"},"tags":[1,{}]}'
    )
    rng, payloads = random.Random(0), set()
    for mutation in random_strings(
        [*"{}[]\",:\\ 0.e-/'", "null", "\t", ""], most_pieces=2
    ):
        start = rng.randrange(len(valid_json) + 1)
        payloads.add(
            valid_json[:start] + mutation + valid_json[start + rng.randrange(4) :]
        )
    parsed_df = parse_messages(
        create_local_table(spark, list(zip(payloads)), "payload string")
    )
    outcomes = {
        row.payload: row.reason or (row.post_id, row.text)
        for row in parsed_df.collect()
    }
    assert outcomes == {payload: expected_outcome(payload) for payload in payloads}
