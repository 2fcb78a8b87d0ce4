"""Small hand-made inputs for each job, with edge cases the delivered samples miss."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import line_table, rows_of
from sparkmill.functions.crypto import decrypt_text, secret
from sparkmill.operators import calls as C
from sparkmill.operators import graph as G
from sparkmill.operators import listens as L
from sparkmill.operators import pairs as PR
from sparkmill.operators import privacy as PV
from sparkmill.operators import readings as R
from sparkmill.operators import text as T
from sparkmill.operators import weather as W
from sparkmill.sources import records as REC


def test_word_count_keeps_case_punctuation_and_skips_blanks(spark):
    lines = line_table(spark, ["  Red red\tred,", "", "red  \"fox\" ", "a\x0bb c d", "x\fy\r"])
    got = dict(rows_of(T.word_count(lines)))
    assert got == {"Red": 1, "red": 2, "red,": 1, '"fox"': 1, "a\x0bb": 1, "c d": 1, "x": 1, "y": 1}


def test_word_length_counts_code_points(spark):
    lines = line_table(spark, ["go go été end.", "😀", "é"])
    assert rows_of(T.word_length_histogram(lines)) == [(1, 1), (2, 3), (3, 1), (4, 1)]


def test_token_occurrences_positions(spark):
    lines = line_table(spark, ["a b", "", " c"])
    assert rows_of(T.token_occurrences(lines)) == [
        ("in/file-0.txt", 0, 1, "a"), ("in/file-0.txt", 0, 2, "b"), ("in/file-0.txt", 5, 1, "c")]


def test_normalized_words_merge_case_and_composition(spark):
    lines = line_table(spark, ["Été, été ÉTÉ!", "«Hello»", "...", "don't"])
    got = dict(rows_of(T.normalized_word_count(lines)))
    assert got == {"été": 3, "hello": 1, "don't": 1}


def test_hot_cold_days_boundaries_and_missing(spark):
    # Fixed-width lines made up for the test: station, date, filler, tmax, tmin.
    def line(station, date, tmax, tmin):
        return f"{station} {date}" + " " * 23 + f"{tmax:>8}{tmin:>8}" + " " * 10
    lines = line_table(spark, [
        line("10001", "20200101", "40.0", "10.0"),
        line("10001", "20200102", "40.1", "9.9"),
        line("10002", "20200102", "43.5", "-2.5"),
        line("10001", "20200103", "-9999.0", "-9999.0"),
        "10001 2020",
    ])
    assert rows_of(W.hot_cold_days(lines)) == [("Cold Day", "20200102", -2.5), ("Hot Day", "20200102", 43.5)]
    assert rows_of(REC.parse_station_days(lines).rejected, "reason") == [("short",)]


def test_patent_count_text_keys_and_odd_lines(spark):
    lines = line_table(spark, ["2 2.1  10 10.1", "", "2 2.1", "3 a b", "0123 x\ty"])
    assert rows_of(PR.patent_count(lines)) == [("0123", 1), ("10", 1), ("2", 2)]
    assert rows_of(REC.parse_key_value_pairs(lines, " ").rejected, "reason") == [("odd_tokens",)]


def test_max_temperature_negative_years_and_invalid_lines(spark):
    lines = line_table(spark, ["2001 -7", "2001\t-3.5", "2002 12 extra", "2002 9", "2003 N/A",
                               "2003 3,5", "2003 1e", "", "2003", "20x3 4", "2004 +5"])
    assert rows_of(R.max_temperature(lines)) == [(2001, -3.5), (2002, 12.0), (2004, 5.0)]
    reasons = rows_of(REC.parse_year_readings(lines).rejected, "reason")
    assert reasons == sorted([("temperature",)] * 3 + [("blank",), ("field_count",), ("year",)])


def test_average_salary_is_a_true_mean_across_files(spark):
    lines = line_table(spark, ["a,1,a,2,a,3", "a,10", "007,2.5", "7,3.865e3", "b,n/a", "c,1,", "d, 4"],
                       files=3)
    got = dict(rows_of(PR.average_salary(lines)))
    assert got == {"a": 4.0, "007": 2.5, "7": 3865.0, "c": 1.0, "d": 4.0}
    assert rows_of(REC.parse_salary_pairs(lines).rejected, "reason") == [("salary",)]


def test_redaction_keeps_positions_of_empty_fields(spark):
    # Patient rows made up for the test.
    lines = line_table(spark, ["PatientId,Name,DOB,Phone Number,Email_Address,SSN,Gender,Disease,weight",
                               "1,,01/02/1990,5550100,a@example.test,000000000,F,Flu,60",
                               "2,\"Doe, J\",01/02/1990,5550100,a@example.test,000000000,F,Flu,60"])
    assert rows_of(PV.redact(lines), "value") == [("1,null,null,null,null,null,F,null,60",)]


def test_deidentify_matches_known_aes_vectors(spark):
    # Known answers for AES-128-ECB with PKCS#7 padding and Base64, test key only.
    key = b"0123456789abcdef"
    expected = {"AUTOMOBILE": "+Sy/qMlR2b81WC9bgcDBvQ==", "BUILDING": "TUsudu/cFi+/66uFAGk8gA==",
                "FURNITURE": "Wd3h6NmH9D7sRqxjR5UvvA==", "HOUSEHOLD": "DntrOhddGRRjSkGc0T/duA==",
                "MACHINERY": "N9m6GvUieaqcmjXZQx5Jlg=="}
    customers = spark.createDataFrame(
        [(i, "n", 1, 1.0, seg) for i, seg in enumerate(expected)],
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    got = dict(rows_of(PV.encrypt_customer_columns(customers, key), "c_custkey", "c_mktsegment"))
    assert [got[i] for i in range(5)] == list(expected.values())


def test_long_values_encrypt_without_line_breaks(spark):
    key = b"0123456789abcdef"
    lines = line_table(spark, ["h", "1," + "x" * 60 + ",d,p,e,s,M,flu,70"])
    value = PV.deidentify(lines, key).first()["value"]
    assert "\n" not in value and "\r" not in value and len(value.split(",")) == 9


@pytest.mark.parametrize("mode", ["ECB", "GCM"])
def test_only_protected_fields_change_and_all_decrypt(spark, mode):
    # A patient row and a key made up for the test.
    key, row = b"0123456789abcdef", "1,Ann,01/02/1990,5550100,a@example.test,000000000,F,Flu,60"
    value = PV.deidentify(line_table(spark, ["h", row]), key, mode=mode).first()["value"]
    sent, got = row.split(","), value.split(",")
    plain = spark.createDataFrame([(v,) for v in got], "v string").select(decrypt_text(F.col("v"), secret(spark, key), mode))
    back = [r[0] for r in plain.collect()]
    for i in range(9):
        assert (back[i] if i + 1 in PV.PROTECTED_POSITIONS else got[i]) == sent[i]
        assert (got[i] == sent[i]) == (i + 1 not in PV.PROTECTED_POSITIONS)


def test_key_length_is_checked_before_reading(spark):
    lines = line_table(spark, ["h", "1,a,b,c,d,e,M,f,7"])
    with pytest.raises(ValueError):
        PV.deidentify(lines, b"short-key")


def test_unique_listeners_and_invalid_records(spark):
    lines = line_table(spark, ["1|7|0|0|0", "1|7|1|0|0", "2|7|0|0|1", "2|8|0|0|0|", "3|8|0",
                               "4|8|0|0|", "x|8|0|0|0", "", " 5|8|0|0|0", "5|8.0|0|0|0",
                               "5|99999999999999999999|0|0|0", "6|9|0|0|0||"])
    parsed = REC.parse_listen_log(lines)
    assert rows_of(L.unique_listeners(parsed.accepted)) == [(7, 2), (8, 1), (9, 1)]
    assert parsed.rejected.count() == 7
    assert parsed.accepted.count() + parsed.rejected.count() == lines.count()


def test_heavy_callers_truncate_each_call(spark):
    lines = line_table(spark, [
        "01|9|2020-01-01 10:00:00|2020-01-01 10:30:59|1",
        "01|9|2020-01-01 11:00:00|2020-01-01 11:30:59|1",
        "02|9|2020-01-01 23:30:00|2020-01-02 00:31:00|1",
        "03|9|bad|bad|0",
        "04|9|2020-01-01 10:00:00|2020-01-01 11:02:00|1",
        "04|9|2020-01-01 12:01:30|2020-01-01 12:00:00|1",
        "05|9|2020-02-30 10:00:00|2020-03-01 10:00:00|1",
        "06|9|2020-01-01 10:00:00|2020-01-01 12:00:00|01",
    ])
    calls = REC.parse_call_log(lines).accepted
    assert rows_of(C.heavy_callers(C.call_minutes(calls))) == [("02", 61), ("04", 61)]
    minutes = dict(rows_of(C.call_minutes(calls).filter("caller = '04'"), "duration_s", "minutes"))
    assert minutes == {3720: 62, -90: -1}


def test_components_with_one_way_edges_and_missing_lines(spark):
    lines = line_table(spark, ["0 3", "1 3", "5 5", "5 6 6", "4294967296", "7 n/a", ""])
    acc = REC.parse_adjacency(lines).accepted
    labels = G.connected_components(G.vertex_ids(acc), G.adjacency_edges(acc))
    assert rows_of(labels) == [(0, 0), (1, 0), (3, 0), (5, 5), (6, 5), (4294967296, 4294967296)]
    assert G.component_count(labels).first()[0] == 3


def test_component_count_of_empty_graph_is_zero(spark):
    lines = line_table(spark, ["", "   "])
    acc = REC.parse_adjacency(lines).accepted
    labels = G.connected_components(G.vertex_ids(acc), G.adjacency_edges(acc))
    assert G.component_count(labels).first()[0] == 0


def test_ten_vertex_sample_graph_has_four_components(spark):
    lines = line_table(spark, ["0 9", "1 4 9", "2 7", "3 5 8", "4 1", "5 3", "6", "7 2", "8 3", "9 0 1"])
    acc = REC.parse_adjacency(lines).accepted
    labels = G.connected_components(G.vertex_ids(acc), G.adjacency_edges(acc))
    assert dict(rows_of(labels)) == {0: 0, 1: 0, 4: 0, 9: 0, 2: 2, 7: 2, 3: 3, 5: 3, 8: 3, 6: 6}
