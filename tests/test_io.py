"""Prediction files and CSV inputs: round trips and file-level edge cases."""

from __future__ import annotations

import os

import pytest

from starcast.plans import item_cf
from starcast.sources import predictions as pio


def test_prediction_file_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("u1", "b1", 3.25), ("u2", "b2", 1.0 / 3.0), ("u3", "b3", None)],
        "user_id string, business_id string, prediction double",
    )
    path = os.path.join(scratch, "io-predictions")
    folder = pio.write_predictions(df, path, single_file=True)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        assert fh.readline().rstrip("\n") == "user_id, business_id, prediction"
    back = {(r.user_id, r.business_id): r.prediction for r in pio.read_predictions(spark, path).collect()}
    assert back == {("u1", "b1"): 3.25, ("u2", "b2"): 1.0 / 3.0, ("u3", "b3"): None}
    # Readers get the newest finished run; the one before it stays.
    newer = pio.write_predictions(df.limit(1), path)
    assert pio.read_predictions(spark, path).count() == 1
    os.remove(os.path.join(newer, "_SUCCESS"))
    assert pio.read_predictions(spark, path).count() == 3
    assert pio.runs(spark, path) == [1, 2]
    inner = os.path.join(newer, "inner")
    pio.write_predictions(df, inner)
    assert pio.runs(spark, inner) == pio.runs(spark, inner, "_SUCCESS") == [1]


def _write(path: str, lines: list[str]) -> None:
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_item_cf_job_on_csv_files(spark, scratch):
    folder = os.path.join(scratch, "csv-job")
    os.makedirs(folder, exist_ok=True)
    train = os.path.join(folder, "train.csv")
    test = os.path.join(folder, "test.csv")
    # Made-up ratings; the header repeats mid-file and must be dropped.
    _write(train, [
        "user_id,business_id,stars",
        "u1,A,5", "u1,B,4", "u2,A,5", "u2,B,5",
        "user_id,business_id,stars",
        "u3,A,2", "u3,B,1", "u4,B,2", "u4,B,4", "u4,C,3", "u1,C,bad",
    ])
    _write(test, ["user_id,business_id,stars", "u4,A,4", "u9,A,3", "u4,A,4", "u1,Z,3"])
    out = os.path.join(folder, "out")
    result = item_cf.run_item_cf_job(spark, train, test, out)
    written = {(r.user_id, r.business_id): r.prediction for r in pio.read_predictions(spark, out).collect()}
    assert set(written) == {("u4", "A"), ("u9", "A"), ("u1", "Z")}
    assert written[("u9", "A")] == pytest.approx(3.5)  # new user: distinct mean of A {5, 2}
    assert written[("u1", "Z")] == pytest.approx(4.5)  # new business: distinct mean of u1 {5, 4}
    assert result["n"] == 3
    # The later line of (u4, B) wins: u4's history is B=4, C=3.
    assert 1.0 <= written[("u4", "A")] <= 5.0


def test_profile_json_files(spark, scratch):
    from starcast.sources import files

    folder = os.path.join(scratch, "profile-files")
    os.makedirs(folder, exist_ok=True)
    # Made-up profiles; u1 appears twice and the later line wins, one line is cut off.
    _write(os.path.join(folder, "users.json"), [
        '{"user_id": "u1", "review_count": 3, "average_stars": 4.5, "useful": 0, "fans": 1, "x": 1}',
        '{"user_id": "u2", "review_count": 1, "average_stars": 2.0, "useful": 5, "fans": 0}',
        '{"user_id": "u1", "review_count": 4, "average_stars": 4.25, "useful": 1, "fans": 1}',
        '{"user_id": "u3", "review_count"',
    ])
    profiles, bad = files.read_user_profile_files(spark, folder)
    got = {r.user_id: (r.review_count, r.average_stars) for r in profiles.collect()}
    assert got == {"u1": (4, 4.25), "u2": (1, 2.0)}
    assert [r.reason for r in bad.collect()] == ["malformed"]


def test_business_profile_files(spark, scratch):
    from starcast.sources import files

    folder = os.path.join(scratch, "business-files")
    os.makedirs(folder, exist_ok=True)
    # Made-up profiles; b1 appears twice and the later line wins, one line is not JSON.
    _write(os.path.join(folder, "businesses.json"), [
        '{"business_id": "b1", "name": "One", "stars": 3.5, "review_count": 3, "is_open": 1}',
        '{"business_id": "b2", "name": "Two", "stars": 2.0, "review_count": 8, "is_open": 0}',
        '{"business_id": "b1", "name": "One", "stars": 4.0, "review_count": 4, "is_open": 1}',
        'b3',
    ])
    profiles, bad = files.read_business_profile_files(spark, folder)
    assert {r.business_id: (r.stars, r.review_count) for r in profiles.collect()} == {"b1": (4.0, 4), "b2": (2.0, 8)}
    assert bad.count() == 1
