"""Delivered CSV lines: header mapping, quote-aware splitting, typing, quarantine and reconciliation.

Every file and line here is made up for the test, including the deliberately
broken ones.
"""

from __future__ import annotations

import pytest

from lendscope.sources import csv_lines
from lendscope.sources.csv_files import header_names, read_csv_with_header, write_csv_with_bom

HEADER = "person_age,person_income,person_home_ownership,person_emp_length,loan_intent,loan_grade,loan_amnt,loan_int_rate,loan_status,loan_percent_income,cb_person_default_on_file,cb_person_cred_hist_length"
REORDERED = "\ufeff LOAN GRADE ,Person Age,person_income,person_home_ownership,person_emp_length,loan_intent,loan_amnt,loan_int_rate,loan_status,loan_percent_income,cb_person_default_on_file,cb_person_cred_hist_length\r"

LINES = [
    (1, 1, HEADER),
    (1, 2, "25,50000,RENT,3.0,EDUCATION,B,10000,11.5,0,0.2,N,4"),
    (1, 3, '30,"12,000",own,2,"MEDICAL, urgent ""now""",C,5000,1.2e+01, 1 ,0.10,Y,3'),
    (1, 4, "22.0,1.2e+04,RENT,x,VENTURE,A,1d,NA,null,?,N,None"),
    (1, 5, "page 2 of 3"),
    (1, 6, ""),
    (1, 7, "\r"),
    (1, 8, '40,60000,RENT,1,"broken,A,7000,9.1,0,0.1,N,5'),
    (1, 9, "41,60000,RENT,1,PERSONAL,A,7000,9.1,0,0.1,N"),
    (2, 1, REORDERED),
    (2, 2, "D,33,70000,MORTGAGE,5,PERSONAL,8000,15.5,1,0.11,N,6\r"),
    (3, 2, "25,50000,RENT,3.0,EDUCATION,B,10000,11.5,0,0.2,N,4"),
    (4, 1, "person_age,person_income"),
    (4, 2, "1,2"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_id bigint, line_no bigint, line string")


def test_headers_are_normalised(spark, lines):
    got = {(r["file_id"], r["position"]): r["column_name"] for r in csv_lines.header_fields(lines).collect()}
    assert got[(2, 1)] == "loan_grade"
    assert got[(2, 2)] == "person_age"
    assert got[(2, 12)] == "cb_person_cred_hist_length"


def test_lines_are_split_typed_and_quarantined(spark, lines):
    tokenized = csv_lines.tokenized_lines(lines)
    reasons = {(r["file_id"], r["line_no"]): r["reason"] for r in tokenized.collect()}
    assert (1, 6) not in reasons and (1, 7) not in reasons
    assert reasons[(1, 2)] is None and reasons[(1, 3)] is None and reasons[(1, 4)] is None
    assert reasons[(1, 5)] == "field_count"
    assert reasons[(1, 8)] == "malformed_quotes"
    assert reasons[(1, 9)] == "field_count"
    assert reasons[(3, 2)] == "no_header"
    assert reasons[(4, 2)] == "header_mismatch"
    rows = {(r["file_id"], r["line_no"]): r for r in csv_lines.typed_loan_rows(csv_lines.raw_loan_fields(tokenized)).collect()}
    quoted = rows[(1, 3)]
    assert quoted["person_income"] is None
    assert quoted["loan_intent"] == 'MEDICAL, urgent "now"'
    assert quoted["loan_int_rate"] == 12.0
    assert quoted["loan_status"] == 1
    assert quoted["person_home_ownership"] == "own"
    junk = rows[(1, 4)]
    assert junk["person_age"] == 22 and junk["person_income"] == 12000
    assert junk["person_emp_length"] is None and junk["loan_amnt"] is None and junk["loan_int_rate"] is None
    assert junk["loan_status"] is None and junk["loan_percent_income"] is None and junk["cb_person_cred_hist_length"] is None
    mapped = rows[(2, 2)]
    assert mapped["loan_grade"] == "D" and mapped["person_age"] == 33 and mapped["cb_person_cred_hist_length"] == 6


def test_numeric_fields_keep_raw_text(spark, lines):
    raw = csv_lines.raw_loan_fields(csv_lines.tokenized_lines(lines))
    values = {(r["line_no"], r["column_name"]): (r["raw_value"], r["parsed_value"]) for r in csv_lines.numeric_field_values(raw).where("file_id = 1").collect()}
    assert values[(3, "person_income")] == ("12,000", None)
    assert values[(4, "loan_amnt")] == ("1d", None)
    assert values[(4, "loan_int_rate")] == ("NA", None)
    assert values[(3, "loan_status")] == (" 1 ", 1.0)


def test_reconciliation(spark, lines):
    files = spark.createDataFrame(
        [(1, "a.csv", 3), (2, "b.csv", None), (3, "c.csv", 0), (4, "d.csv", 5), (5, "e.csv", 2)],
        "file_id bigint, file_name string, declared_rows bigint",
    )
    got = {r["file_id"]: r for r in csv_lines.reconcile_row_counts(files, csv_lines.tokenized_lines(lines)).collect()}
    assert (got[1]["data_lines"], got[1]["parsed_rows"], got[1]["quarantined_lines"], got[1]["status"]) == (6, 3, 3, "match")
    assert got[2]["status"] == "no_manifest"
    assert (got[3]["parsed_rows"], got[3]["status"]) == (0, "match")
    assert got[4]["status"] == "short"
    assert (got[5]["data_lines"], got[5]["status"]) == (0, "short")


def test_bom_export_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("A", 3, 0.5), ("B", 1, None)], "loan_grade string, total_loans bigint, default_rate double")
    path = f"{scratch_dir}/bom-export"
    write_csv_with_bom(df, path)
    import glob

    part = sorted(glob.glob(f"{path}/part-*.csv"))[0]
    with open(part, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    assert header_names(spark, path)[0] == "loan_grade"
    back = read_csv_with_header(spark, path, "loan_grade string, total_loans bigint, default_rate double")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_read_loan_csv_file(spark, scratch_dir):
    from lendscope.sources.csv_files import read_loan_csv

    # A made-up delivered file: mark, CRLF line ends, odd header spellings, missing tokens, junk numbers.
    text = (
        "\ufeff Person Age ,person_income,PERSON_HOME_OWNERSHIP,person_emp_length,loan intent,loan_grade,loan_amnt,"
        "loan_int_rate,loan_status,loan_percent_income,cb_person_default_on_file,cb_person_cred_hist_length\r\n"
        '22,59000,RENT,123.0,"PERSONAL, misc",D,35000,16.02,1,0.59,Y,3\r\n'
        "21,NA,own,,EDUCATION,B,1000,null,0,0.1,N,x\r\n"
    )
    path = f"{scratch_dir}/one-delivery.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = sorted(read_loan_csv(spark, path).collect(), key=lambda r: r["person_age"])
    assert [r["person_age"] for r in rows] == [21, 22]
    assert rows[1]["loan_intent"] == "PERSONAL, misc"
    assert rows[1]["loan_int_rate"] == 16.02 and rows[1]["loan_status"] == 1
    assert rows[0]["person_income"] is None and rows[0]["person_emp_length"] is None
    assert rows[0]["loan_int_rate"] is None and rows[0]["cb_person_cred_hist_length"] is None
    assert rows[0]["person_home_ownership"] == "own"


def test_files_of_a_folder_keep_their_own_column_order(spark, scratch_dir):
    import os

    from lendscope.columns import LOAN_FIELDS
    from lendscope.sources.csv_files import read_loan_csv

    folder = f"{scratch_dir}/deliveries"
    os.makedirs(folder)
    values = dict.fromkeys(LOAN_FIELDS, "1") | {"person_age": "25", "person_income": "10000", "person_home_ownership": "RENT"}
    for number, names in enumerate((LOAN_FIELDS, LOAN_FIELDS[::-1])):
        with open(f"{folder}/{number}.csv", "w", encoding="utf-8") as file:
            file.write(",".join(names) + "\n" + ",".join(values[n] for n in names) + "\n")
    rows = read_loan_csv(spark, folder).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (rows[0]["person_age"], rows[0]["person_income"], rows[0]["person_home_ownership"]) == (25, 10000, "RENT")


def test_files_with_quoted_missing_and_additional_columns(spark, scratch_dir):
    import os

    import pytest

    from lendscope.columns import LOAN_FIELDS
    from lendscope.sources.csv_files import read_loan_csv

    folder = f"{scratch_dir}/other headers"
    os.makedirs(folder)
    values = dict.fromkeys(LOAN_FIELDS, "1") | {"loan_intent": '"say ""yes"", now"'}
    headers = {
        "quoted [1].csv": [(f'"{n}"', values[n]) for n in LOAN_FIELDS],
        "more 100%.csv": [*values.items(), ('"branch, town"', "x")],
        "fewer.csv": [*values.items()][1:],
    }
    for name, columns in headers.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(",".join(line) for line in zip(*columns)) + "\n")
    rows = sorted(read_loan_csv(spark, folder).collect(), key=lambda r: r["person_age"] or 0)
    assert [r["person_age"] for r in rows] == [None, 1, 1]
    assert {r["loan_intent"] for r in rows} == {'say "yes", now'}
    assert rows[1] == rows[2] and rows[0][1:] == rows[1][1:]
    with open(f"{folder}/none.csv", "w", encoding="utf-8") as file:
        file.write("a,b\n1,2\n")
    with pytest.raises(ValueError, match="none.csv"):
        read_loan_csv(spark, folder)


def test_plans_follow_replaced_tables(spark, scratch_dir, small_dir):
    from lendscope.plans import queries

    folder, book = f"{scratch_dir}/replaced", spark.read.parquet(f"{small_dir}/loan_book.parquet")
    counts = []
    for rows in (book.limit(40), book.limit(900)):
        rows.write.mode("overwrite").parquet(f"{folder}/loan_book.parquet")
        counts.append(queries.latest_loan_versions(spark, folder).count())
    assert counts[0] <= 40 < counts[1]
