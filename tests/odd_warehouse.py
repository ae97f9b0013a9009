"""Generate a small warehouse of edge-case rows. All names, IDs and corrupted values are synthetic.

The data includes nulls, duplicate keys, orphaned foreign keys and boundary values. The first value of
each pool is sampled for about a third of the rows, so every key sampled from a pool is skewed.
"""

import random

from cardledger.sources.schemas import PROFILE_COLUMNS

CLIENT_IDS = [1, 2, 3, 4, 10, 11, 12, -5, 2**62]
SUBPROGRAM_IDS = [7, 8, 100, -2]
MONTHS = [22020, 12020, 32020, 122019, 112019, 102019, 62019, 22019, 12019, 122018]
REPORT_IDS = ["R1", "r1", "R1 ", "", "É", *(f"R{number}" for number in range(2, 22))]
COMPANY_IDS = ["C1", "c1", "C2", "C3", "", "Total"]
PROXY_NUMBERS = [
    "0031",
    "31",
    "0000000000000",
    "",
    *(f"{number:013d}" for number in range(1, 25)),
]
CURRENCIES = ["USD", "CAD", "cad", "MXN", "", "A/=", "JPY"]
NAMES = [
    "Acme Rewards",
    "acme rewards ",
    "O'Hara 5%",
    "",
    " ",
    "Émile, Inc.",
    "￮",
    "\U0001f600",
    'a"\\\r\n',
]
TIMESTAMPS = [
    "2020-02-01 00:00:00",
    "2020-02-01 00:00:00.000001",
    "2020-01-31 23:59:59.999999",
    "2020-02-29 23:00:00",
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00",
    "2019-12-01 00:00:00",
    "2020-04-15 00:00:00",
    "2011-12-30 12:00:00",
]
LOAD_AMOUNTS = ["25", "0", "300", "0.9999", "-10", "64", "499.99"]
BALANCES = [
    "0",
    "25",
    "200",
    "-2.5",
    "2.5",
    "0.0001",
    "-0.4",
    "300.0005",
    "1",
    "12.3457",
]
ID_LISTS = [
    "1",
    "1,2,",
    " 02 ,+2,x,,3",
    "",
    ",",
    "10,11",
    "11,12",
    "-5,9223372036854775808",
    "4,4",
    "99",
    "1.0,\t1",
    "3,,",
]

LEGACY_VALUE_POOLS = {
    "order_no": [
        "7",
        "007",
        " +7 ",
        "-0",
        "-1",
        "18446744073709551615",
        "18446744073709551616",
        "",
        "7\n",
        "٧",
        "9",
    ],
    "order_guid": ["a", "A", "", "a ", "b", "c"],
    "company_id": ["C1", "", "x" * 12, "x" * 12 + " "],
    "contact_name": ["Ann", "\U0001f600" * 20, "é" * 21],
    "currency": ["USD", "usd ", "U"],
    "order_status": ["new", ""],
    "notes": NAMES,
    "card_count": [
        "3",
        " 12 ",
        "+5",
        "2.0",
        "1,200",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 50 + "1",
    ],
    "order_amount": [
        "1.25",
        "2.675",
        "-15.505",
        "5.",
        ".5",
        "1e3",
        "9" * 36 + ".994",
        "9" * 36 + ".995",
        "9" * 60,
    ],
    "fee_rate": [
        "0.1",
        "-2.5E-3",
        "1e999",
        "1e-999",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e",
        " 3 ",
    ],
    "ordered_at": [
        "2019-03-10 02:30:00",
        " 2019-03-10 02:30:00.5 ",
        "2019-03-10 02:30:00.1234567",
        "2019-03-10T02:30:00",
        "2019-02-29 00:00:00",
        "2019-03-10 24:00:00",
        "2019-03-10 23:59:60",
        "0000-00-00 00:00:00.000",
        "0000-00-00 00:00:01",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "2019-03-10",
    ],
    "ship_date": [
        "2020-02-29",
        "2019-02-29",
        "0000-00-00",
        "2019-00-10",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2019-3-1",
        "2019",
        "0000-00-00 00:00:00",
    ],
    "is_rush": ["1", "0", " 1 ", "true", "01", ""],
    "options_json": [
        '{"channel": "w\\u00e9b", "shipping": {"days": 3}, "tags": [1, null, {}]}',
        ' \n{"tags": [], "Channel": "x"}',
        '{"channel": 7, "shipping": {"days": "3"}, "tags": "[1]"}',
        '{"shipping": {"days": 3.0}, "channel": null}',
        '{"shipping": {"days": 9223372036854775808}}',
        '{"shipping": [{"days": 1}]}',
        '[{"channel": "x"}]',
        "null",
        '"{"',
        "12",
        "",
        " ",
        "{'a': 1}",
        '{"a": ',
        "[1,]",
        "NaN",
    ],
    "artwork": [b"\x00\xff", b"", b"png"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)

    def sample_skewed(pool):
        return pool[0] if rng.random() < 0.3 else rng.choice(pool)

    def generate_rows(count, required=None, unique=None, duplicates=False, **pools):
        records = [
            {
                **{
                    column: None if rng.random() < 0.08 else sample_skewed(pool)
                    for column, pool in pools.items()
                },
                **{
                    column: sample_skewed(pool)
                    for column, pool in (required or {}).items()
                },
            }
            for _ in range(count)
        ]
        for column, values in (unique or {}).items():
            for row, value in zip(records, rng.sample(values, count)):
                row[column] = value
        return records + (
            rng.choices(records, k=count // 8) + records[:1] * (count // 8)
            if duplicates
            else []
        )

    id_range = range(1, 2**40)
    profile_pools = {
        **dict.fromkeys(PROFILE_COLUMNS, ["x"]),
        "first_name": ["Ann", ""],
        "state_code": ["ja", " JA ", "é"],
    }
    id_pools = {"client_id": CLIENT_IDS, "subprogram_id": SUBPROGRAM_IDS}
    string_id_pools = {
        "client_id": [
            "1",
            "01",
            " 2 ",
            "+3",
            "10",
            "11",
            "-5",
            "TEST1",
            "1-",
            "",
            "1.0",
            "9223372036854775808",
        ],
        "subprogram_id": ["7", "07", "8", "2", "x", "55"],
    }
    fee_columns = [
        "shared_reissue_total",
        "client_reissue_total",
        "card_fee_deduction",
        "unfunded_card_fee_deduction",
    ]
    breakage_columns = [
        "total_breakage",
        "additional_adjustments",
        "current_month_breakage",
        "breakage_owed",
    ]
    count_columns = ["total_cards", "shared_reissue_count", "client_reissue_count"]
    work_dates = [
        "2020-04-15 00:00:00",
        "2020-04-15 23:59:59",
        "2020-04-16 00:00:00",
        "2020-04-14 08:00:00",
        *TIMESTAMPS[:7],
    ]
    return {
        "feed_header": generate_rows(
            12, unique={"header_id": range(13)}, work_of_date=work_dates
        ),
        "feed_detail": generate_rows(
            300,
            {"header_id": range(14)},
            {"detail_id": id_range},
            duplicates=True,
            **id_pools,
            **profile_pools,
            client_name=NAMES,
            currency=CURRENCIES,
            proxy_number=PROXY_NUMBERS,
        ),
        # A null ID in the dimension blocks the daily job's inserts, so only even seeds generate null IDs.
        "client_dim": generate_rows(
            30,
            string_id_pools if seed % 2 else None,
            duplicates=True,
            **string_id_pools,
            currency=CURRENCIES,
            client_name=NAMES,
        ),
        "program_names": generate_rows(
            30, duplicates=True, **id_pools, client_name=NAMES, subprogram_name=NAMES
        ),
        "cards": generate_rows(
            300,
            {"month_year": MONTHS},
            {"row_id": id_range},
            **id_pools,
            **profile_pools,
            client_name=NAMES,
            acct_ending=["0012"],
            proxy_number=[*PROXY_NUMBERS, "unregistered"],
            create_date=TIMESTAMPS,
            expiration_date=TIMESTAMPS,
            value_load=[*LOAD_AMOUNTS, "2147483647.5"],
            breakage=BALANCES,
            address3=["AB_C_D", "AB  ", "AB _C", "_C", "", " AB\t"],
            card_comment=NAMES,
            payment_ref_no=["P1"],
            client_key=["K", "", "000000000", *map(str, range(300))],
            client_unique_id=["", *map(str, range(40))],
        ),
        "program_month": generate_rows(
            90,
            {**id_pools, "month_year": MONTHS},
            duplicates=True,
            client_name=NAMES,
            subprogram_name=NAMES,
            total_cards=[1, 0, 3, 32, -2],
            total_load=LOAD_AMOUNTS,
            breakage=BALANCES,
            insert_date=TIMESTAMPS,
        ),
        "companies": generate_rows(
            len(COMPANY_IDS), unique={"company_id": COMPANY_IDS}, company_name=NAMES
        ),
        "report_defs": generate_rows(
            len(REPORT_IDS),
            unique={"report_id": REPORT_IDS},
            company_id=[*COMPANY_IDS, "unknown"],
            report_name=NAMES,
            vendor_id=["v1", "V1", "v1 ", ""],
            remittance=NAMES,
            client_share=["25", "0", "33.33", "-0.5", "150"],
            is_active=[True] * 9 + [False],
            is_deleted=[False] * 9 + [True],
            client_ids=ID_LISTS,
        ),
        "report_month": generate_rows(
            80,
            {"report_id": [*REPORT_IDS, "unknown"], "month_year": MONTHS},
            duplicates=True,
            client_ids=ID_LISTS,
            client_names=[*NAMES, "a,,b,", "é" * 300],
            currency=CURRENCIES,
            total_load=LOAD_AMOUNTS,
            **dict.fromkeys(count_columns, [3, 0, 32]),
            **dict.fromkeys([*fee_columns, *breakage_columns], BALANCES),
        ),
        "ledger": generate_rows(
            150,
            unique={"transaction_id": id_range},
            report_id=[*REPORT_IDS, "unknown"],
            trans_by=["Auto", "Auto", "auto", "Auto "],
            transaction_date=TIMESTAMPS,
            outstanding_balance=BALANCES,
        ),
        "legacy_orders": generate_rows(
            200, unique={"export_line": id_range}, **LEGACY_VALUE_POOLS
        ),
        "card_accounts": generate_rows(
            60,
            unique={"card_id": range(61)},
            **id_pools,
            proxy_number=PROXY_NUMBERS,
            currency=CURRENCIES,
            create_date=TIMESTAMPS,
            expiration_date=[*TIMESTAMPS, "2020-03-01 00:00:00"],
        ),
        "card_transactions": generate_rows(
            300,
            unique={"txn_id": id_range},
            duplicates=True,
            card_id=range(64),
            amount=[*BALANCES, "-25"],
            txn_time=[*work_dates, "2020-04-03 00:00:00", "2020-04-02 23:59:59.999999"][
                ::-1
            ],
            kind=["load", "purchase", "refund", "fee", "correction", "LOAD", "fee "],
        ),
        "card_reissues": generate_rows(
            80,
            unique={"reissue_id": id_range},
            card_id=range(64),
            reissue_date=[*TIMESTAMPS, "2020-03-01 00:00:00"],
            cost_bearer=["shared", "client", "client", "issuer", "SHARED", "client "],
            amount=BALANCES,
        ),
        "report_fees": generate_rows(
            60,
            unique={"fee_id": id_range},
            report_id=[*REPORT_IDS, "unknown"],
            valid_from=TIMESTAMPS,
            card_fee=BALANCES,
            unfunded_card_fee=BALANCES,
        ),
        "report_adjustments": generate_rows(
            60,
            {"month_year": MONTHS},
            {"adjustment_id": id_range},
            report_id=[*REPORT_IDS, "unknown"],
            amount=BALANCES,
        ),
    }
