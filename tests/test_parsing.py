"""Upload-line and profile-line parsing, including deliberately broken lines.

The ids, names and numbers in the hand-written lines below are made up for
the tests.
"""

from __future__ import annotations

import datetime
import json

import pytest

from starcast.sources import profile_lines as pl

T0 = datetime.datetime(2026, 1, 2, 3, 4, 5)
HEADER = "user_id,business_id,stars"
BOM_HEADER = "﻿" + HEADER

# (file, line_no, text, expected: None for good, "header", or the reason)
RATING_LINES = [
    ("a.csv", 1, HEADER, "header"),
    ("a.csv", 2, "u1,b1,4", None),
    ("a.csv", 3, "u1,b2, 3.5 \r", None),
    ("a.csv", 4, HEADER, "header"),
    ("a.csv", 5, "user_id, business_id, stars", "not_a_number"),
    ("a.csv", 6, "", "too_few_fields"),
    ("a.csv", 7, "u2,b1", "too_few_fields"),
    ("a.csv", 8, ",b1,4", "empty_id"),
    ("a.csv", 9, "u2,b1,four", "not_a_number"),
    ("a.csv", 10, "u2,b1,N/A", "not_a_number"),
    ("a.csv", 11, "u2,b1,4.5e1", "out_of_range"),
    ("a.csv", 12, "u2,b1,0", "out_of_range"),
    ("a.csv", 13, "u2,b1,5,web,extra", None),
    ("a.csv", 14, " u3,B1,2", None),
    ("a.csv", 15, "u1,b1,4", None),
    ("b.csv", 1, BOM_HEADER, "header"),
    ("b.csv", 2, HEADER, "not_a_number"),
    ("b.csv", 3, "u4,b4,+1.", None),
]


PROFILE_LINES = [
    ("user_1.json", '{"user_id": "u1", "review_count": 3, "average_stars": 4.5, "useful": 0, "fans": 1, "x": {"y": 1}}', None),
    ("user_1.json", '  {"user_id": "Jo\\u00e3o", "review_count": 1, "average_stars": 4, "useful": 2, "fans": 0}  ', None),
    ("user_1.json", "   ", "empty"),
    ("user_1.json", '{"user_id": "u2", "review_count": 3', "malformed"),
    ("user_1.json", '{"user_id": "u2"} {"user_id": "u3"}', "malformed"),
    ("user_1.json", '["user_id"]', "malformed"),
    ("user_1.json", '{"user_id": "u2", "review_count": null, "average_stars": 4.5, "useful": 0, "fans": 1}', "missing_key"),
    ("user_1.json", '{"user_id": "u2", "average_stars": 4.5, "useful": 0, "fans": 1}', "missing_key"),
    ("user_1.json", '{"user_id": "u2", "review_count": "3", "average_stars": 4.5, "useful": 0, "fans": 1}', "wrong_type"),
    ("user_1.json", '{"user_id": "u2", "review_count": 3.5, "average_stars": 4.5, "useful": 0, "fans": 1}', "wrong_type"),
    ("user_1.json", '{"user_id": 7, "review_count": 3, "average_stars": 4.5, "useful": 0, "fans": 1}', "wrong_type"),
    ("business_1.json", '{"business_id": "b1", "stars": 3.5, "review_count": 10, "hours": {"monday": "9:0-17:0"}}', None),
    ("business_1.json", '{"business_id": "b1", "stars": "3.5", "review_count": 10}', "wrong_type"),
    ("business_1.json", '{"business_id": "b2", "stars": 3.5}', "missing_key"),
    ("other_1.json", '{"business_id": "b2", "stars": 3.5, "review_count": 1}', "unknown_file"),
]


def test_profile_lines(spark):
    lines = spark.createDataFrame(
        [(i, f, i + 1, t, T0) for i, (f, t, _) in enumerate(PROFILE_LINES)],
        "line_id bigint, file_name string, line_no int, line string, received_at timestamp",
    )
    users = {r.line_id: r for r in pl.parse_user_profile_lines(lines).collect()}
    businesses = {r.line_id: r for r in pl.parse_business_profile_lines(lines).collect()}
    bad = {r.line_id: r.reason for r in pl.quarantine_profile_lines(lines).collect()}
    for i, (_, text, expected) in enumerate(PROFILE_LINES):
        if expected is None:
            assert (i in users or i in businesses) and i not in bad, text
        else:
            assert bad.get(i) == expected, text
    assert users[1].user_id == "João" and users[1].average_stars == 4.0
    assert businesses[11].stars == 3.5 and businesses[11].review_count == 10


def _python_reason(file_name: str, line: str):
    if file_name.startswith("user_"):
        fields = [("user_id", "id"), ("review_count", "int"), ("average_stars", "num"), ("useful", "int"), ("fans", "int")]
    elif file_name.startswith("business_"):
        fields = [("business_id", "id"), ("stars", "num"), ("review_count", "int")]
    else:
        return "unknown_file"
    text = line.strip()
    if not text:
        return "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(obj.get(k) is None for k, _ in fields):
        return "missing_key"
    for k, kind in fields:
        v = obj[k]
        ok = {
            "id": isinstance(v, str) and v != "",
            "int": isinstance(v, int) and not isinstance(v, bool),
            "num": isinstance(v, (int, float)) and not isinstance(v, bool),
        }[kind]
        if not ok:
            return "wrong_type"
    return None
