"""Edge-case rows for every table. All rows, including malformed records, are synthetic test data."""

from datetime import UTC, datetime

NOON = datetime(2024, 3, 27, 12, tzinfo=UTC)
BEFORE_MIDNIGHT = datetime(2024, 3, 27, 23, 59, 59, 999999, tzinfo=UTC)
HOUR_BEFORE_NOON_MS = int(NOON.timestamp() - 3600) * 1000
MAX_ID = 2**63 - 1

TEXTS = [
    None,
    "",
    " \t\n",
    "null",
    "NaN",
    "#",
    '"',
    ' leading, "quoted" and\\trailing\\ ',
    "first line\r\nsecond line\rthird line\n",
    "@opens stays @goes_a-way\u00a0@città too\u2003@٣digits",
    "see https://t.example/a1/rest http://bare.example HTTP://UPPER.example/x",
    "glued http://a.example/b@mention",
    "ΟΔΟΣ ΟΔΟΣ. ΣΣΣΣΣ ΟΔΟΣ'ΑΒ İstanbul STRAẞE",
    "2020vision covid19 ٣digits ²squared cafe\u0301 😀😀😀😀 😀😀😀😀😀",
    "vertical\vtab form\ffeed no\u00a0break line\u2028separator",
    "mice geese wolves wolf lonely LONELY chained middle stopping ponies boxes firemen s",
    "repeat " * 3000 + "finally",
]

# Maps each payload to its expected rejection reason, or None if it is a valid post.
PAYLOADS = {
    None: "blank",
    "": "blank",
    " \t ": "blank",
    "\u00a0": "unreadable",
    "null": "unreadable",
    "12": "unreadable",
    '"text"': "unreadable",
    '[{"id":1,"text":"in an array"}]': "unreadable",
    '{"id":1,"text":"cut off","lang":"i': "unreadable",
    '{"id":1,"text":"followed"} by more': "unreadable",
    '{"id":1,"text":"one"},{"id":2,"text":"two"}': "unreadable",
    '{"id":1,"text":"closed twice"}]': "unreadable",
    "{'id':1,'text':'single quotes'}": "unreadable",
    "{}": "not_post",
    '{"delete":{"id":1,"text":"nested"}}': "not_post",
    '{"id":"1","text":"id is a string"}': "not_post",
    '{"id":1.0,"text":"id is a decimal"}': "not_post",
    '{"id":1e3,"text":"id has an exponent"}': "not_post",
    '{"id":true,"text":"id is a boolean"}': "not_post",
    '{"id":9223372036854775808,"text":"id is too large"}': "not_post",
    '{"ID":1,"Text":"keys in another case"}': "not_post",
    '{"id":1,"text":7}': "not_post",
    '{"id":1,"text":null}': "not_post",
    '{"id":1,"text":["list"]}': "not_post",
    ' {"id":-3,"text":""} ': None,
    '{"id":9223372036854775807,"text":"lonely \\u00e8\\n\\ud83d\\ude00","lang":"it"}': None,
    '{"id":4,"text":"TRACKED words","lang":"en","user":null,"timestamp_ms":17}': None,
    '{"id":4,"text":"tracked again","lang":"en","user":{"name":5},"timestamp_ms":"-1"}': None,
    '{"id":5,"text":"distant future","timestamp_ms":"99999999999999999999"}': None,
    '{"id":6,"text":"outer words","reposted":{"id":7,"text":"x","user":{"name":"Inner"}}}': None,
    f'{{"id":8,"text":"just in time","timestamp_ms":"{HOUR_BEFORE_NOON_MS}"}}': None,
    f'{{"id":8,"text":"just too late","timestamp_ms":"{HOUR_BEFORE_NOON_MS - 1}"}}': None,
}

# Maps each CSV record to its expected parsed post or rejection reason.
RECORDS = {
    None: "blank",
    " \r\n": "blank",
    "1,2": "fields",
    "1,2,three,four": "fields",
    '1,2,"unclosed': "fields",
    '1,2,stray"quote': "fields",
    '1,2,"closed"early': "fields",
    '1,2, "space first"': "fields",
    "1,2,line\nbreak": "fields",
    "1,2,line end\n": "fields",
    '"1,2",text': "fields",
    "post_id,user_id,text": "ids",
    ",2,text": "ids",
    " 1,2,text": "ids",
    "+1,2,text": "ids",
    "1,2.0,text": "ids",
    "١,2,text": "ids",
    '"1,2",3,text': "ids",
    '1,",",text': "ids",
    '"1\n",2,text': "ids",
    "9223372036854775808,2,text": "ids",
    "1,2,": "no_text",
    '1,,""': "no_text",
    "1,2,  ": (1, 2, "  "),
    '"-007","",back\\slash': (-7, None, "back\\slash"),
    '-9223372036854775808,2,""""': (-(2**63), 2, '"'),
    '1,2,"a, ""b""\r\nc"': (1, 2, 'a, "b"\r\nc'),
    '1,2,"' + 'x""' * 20_000 + '"': (1, 2, 'x"' * 20_000),
}


def _vector(weights):
    return {"dim": 8192, "indices": list(weights), "weights": list(weights.values())}


_VECTORS = [
    (None, ["nothing"], _vector({})),
    (1, ["zero", "zero"], _vector({5: 0.0})),
    (1, ["edge", "～", "😀"], _vector({0: 2.5, 8191: 2.5})),
    (MAX_ID, ['a,"b"', "\u00a0"], _vector({3: 0.1, 7: 0.7})),
    (-1, ['a,"b"', "\u00a0"], _vector({3: 0.1, 7: 0.7})),
    (
        2,
        [f"word{i % 300}" for i in range(900)],
        _vector(dict.fromkeys(range(300), 3.0)),
    ),
]

# One cluster of zero vectors, two singleton clusters, and one of identical vectors with a very large ID.
_PREDICTIONS = [40, 40, 41, 2**31 - 1, 2**31 - 1, 42]

EDGE_CASE_ROWS = {
    "posts": [(i // 2, None if i % 3 else MAX_ID, text) for i, text in enumerate(TEXTS)]
    * 2,
    "dump_records": [(-i, "odd/dump 1", record) for i, record in enumerate(RECORDS, 1)],
    "stream_messages": [
        *((i, NOON, payload) for i, payload in enumerate(PAYLOADS)),
        *(
            (i, BEFORE_MIDNIGHT, payload)
            for i, payload in enumerate(PAYLOADS, len(PAYLOADS))
        ),
    ],
    "captured_posts": [
        *(
            (100 + i // 3, BEFORE_MIDNIGHT, "it", text, None)
            for i, text in enumerate(TEXTS)
        ),
        (4, NOON, None, "in the corpus already", None),
        (200, NOON, "it", "Tracked tracked #tag two words", {"id": None, "name": "B"}),
        (200, NOON, "IT", "Tracked tracked #tag two words", {"id": 9, "name": None}),
    ],
    "post_features": [(-i, *row) for i, row in enumerate(_VECTORS)],
    "clustered_posts": [(-i, *row, _PREDICTIONS[i]) for i, row in enumerate(_VECTORS)],
    "stop_words": [
        ("LONELY", "it"),
        ("lonely", "en"),
        ("geese", "en"),
        ("finally", "de"),
    ],
    "lemma_lexicon": [
        ("mice", "mouse"),
        ("geese", "goose"),
        ("wolves", "wolfish"),
        ("wolves", "wolfy"),
        ("wolves", "wolfa"),
        ("chained", "middle"),
        ("middle", "ending"),
        ("stopping", "lonely"),
        ("pony", "pony"),
        ("box", "box"),
        ("fireman", "fireman"),
    ],
    "track_keywords": [
        (None,),
        ("",),
        ("TRACKED",),
        ("tracked",),
        ("#tag",),
        ("two words",),
    ],
}
