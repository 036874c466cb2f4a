"""Typed CSV ingest keeps values byte for byte and quarantines bad records."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

from revora.sources.csv_files import read_csv_table

HEADER = "review_id,review_date,customer_id,review_text,loaded_at\n"


def test_values_round_trip_and_bad_records_quarantined(spark, scratch):
    folder = os.path.join(scratch, "csv_reviews")
    os.makedirs(folder, exist_ok=True)
    nfd = unicodedata.normalize("NFD", "câmera")
    # Made-up review records, including deliberately malformed ones.
    body = (
        '1,2024-01-02,10,"  Padded, with comma  ",2024-01-03 04:05:06.123456\n'
        '2,2024-01-02,,"He said ""ótimo""\nsecond line 😍",2024-01-03 04:05:06.000001\n'
        f'3,2024-01-02,11,{nfd},2024-01-03 04:05:06.000000\n'
        '4,2024-01-02,12,,2024-01-03 04:05:06.000000\n'
        '5,2024-01-02,12,"",2024-01-03 04:05:06.000000\n'
        'x6,2024-01-02,12,bad id,2024-01-03 04:05:06.000000\n'
        '7,2024-13-45,12,bad date,2024-01-03 04:05:06.000000\n'
    )
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(HEADER + body)
    good, bad = read_csv_table(spark, folder, "product_reviews")
    rows = {r["review_id"]: r for r in good.collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert rows[1]["review_text"] == "  Padded, with comma  "
    assert rows[1]["loaded_at"] == dt.datetime(2024, 1, 3, 4, 5, 6, 123456)
    assert rows[2]["review_text"] == 'He said "ótimo"\nsecond line 😍' and rows[2]["customer_id"] is None
    assert rows[3]["review_text"] == nfd
    assert rows[4]["review_text"] is None
    assert rows[5]["review_text"] == ""
    quarantined = bad.collect()
    assert len(quarantined) == 2
    assert all(q["file_name"].endswith("part-0.csv") and q["raw_text"] for q in quarantined)
