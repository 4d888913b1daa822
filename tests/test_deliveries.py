"""All export lines in this module, including the malformed ones, are synthetic."""

from panelcast.operators.feeds import find_rejected_lines
from panelcast.sources.store import read_table
from tests import samples
from tests.support import collect_sorted_rows

EXPECTED_KIND_BY_LINE = {
    "": "blank",
    " \r ": "blank",
    ",client_nr,yearmonth,credit_application,nr_credit_applications": "header",
    '﻿"", "client_nr"\r': "header",
    "1,2,202501,0,0": "record",
    '"1", 2.0 ,"NA",,-0\r': "record",
    "-9223372036854775808,9223372036854775807,2147483647,0,0": "record",
    "client_nr": "malformed",
    "1,client_nrs,202501,0,0": "malformed",
    ",2,202501,0,0": "malformed",
    "NA,2,202501,0,0": "malformed",
    "1,2,202501,0": "malformed",
    "1,2,202501,0,0,": "malformed",
    "1,2,202501,na,0": "malformed",
    "1,2,202501,0,1.5": "malformed",
    "1,2,202501,0,1.00": "malformed",
    "1,2,202501,0,1e3": "malformed",
    "1,2,202501,0,+1": "malformed",
    "1,2,202501,0,\t1": "malformed",
    "1,2,202501,0,١": "malformed",
    '1,2,202501,0," 1"': "malformed",
    '1,2,202501,0,""1""': "malformed",
    '1,2,202501,0,"1': "malformed",
    '1,2,202501,"12,5"': "malformed",
    "1,2,2147483648,0,0": "malformed",
    "1,9223372036854775808,202501,0,0": "malformed",
    "1" + ", " * 20_000 + "x": "malformed",
}


def test_rejected_lines_include_rejection_reason(spark):
    lines = ["1,,0,0,0", "2,5,202513,0,0", "3,5,202501,0,0", "paused", ",client_nr", ""]
    assert collect_sorted_rows(
        find_rejected_lines(samples.make_export_lines(spark, applications=lines)),
        "line_text",
        "reason",
    ) == [
        ("1,,0,0,0", "no_client"),
        ("2,5,202513,0,0", "bad_month"),
        ("paused", "malformed"),
    ]
