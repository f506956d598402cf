"""Build a copy of the input tables with random nulls, duplicate rows and edge-case values.

All added rows, including the names and the deliberately malformed lines, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from claimrisk.schemas import CLAIMS, TABLES
from tests.support import write_data_folder

_NON_NULLABLE_COLUMNS = {
    "providers": {"provider_id", "is_fraud", "fraud_ring_id"},
    "patients": {"patient_id"},
    "claims": {"claim_id", "received_at"},
    "submissions": {"claim_id", "received_at"},
    "network_edges": {"edge_id", "source_id", "target_id"},
    "exclusions": {"record_id"},
    "utilization": {"line_id", "data_year"},
}
_SERIAL_COLUMNS = {"line_id", "edge_id", "record_id"}
_DEFAULT_TIMESTAMP = "2024-03-31 23:59:59"


def claim_line(**fields: str) -> str:
    """Build one raw CSV line of a claims file. Fields are inserted verbatim, without quoting."""
    values = {"claim_id": "C1", "received_at": "2025-07-01 08:00:00", **fields}
    return ",".join(values.get(column, "") for column in CLAIMS)


def utilization_line(
    code: str, npi: str = "N1", fields: int = 28, name: str = "DOE"
) -> str:
    """Build one raw CSV line of a yearly utilization file."""
    values = {0: npi, 1: name, 5: "I", 17: code, 22: "7"}
    return ",".join(values.get(position, "") for position in range(fields))


def _build_edge_case_rows() -> dict[str, list[dict]]:
    non_fraud_fields = {"is_fraud": False, "fraud_ring_id": -1}
    amounts = [
        "0.50",
        "1.50",
        "2.50",
        "-99.50",
        "9.50",
        "0.00",
        "0.49",
        "300.00",
        "300.01",
        "99999999999999.99",
        None,
    ]
    valid_numbers = ["12.7", "-3.7", " 5 ", "\t5", "+.5e1", "5.", "9e14", "-0"]
    invalid_numbers = ["1e15", "1e999", "0x1F", "1d", "٣", ".", "7\n"]
    date_strings = [
        "20240229",
        "20230229",
        "00000101",
        "00010101",
        "99991231",
        "2024011",
        " 20240101",
        "20240101\n",
        "",
    ]
    return {
        "providers": [
            {
                "provider_id": "007",
                "provider_name": ' "Ünï", \\ \r\n#',
                "credential": "😀",
                "fraud_type": [],
                **non_fraud_fields,
            },
            {
                "provider_id": "008",
                "provider_name": "",
                "credential": "￮",
                "zip_code": "x",
                **non_fraud_fields,
            },
            {
                "provider_id": " 009",
                "is_fraud": True,
                "fraud_ring_id": 77,
                "fraud_type": ["upcoding", None] * 2,
            },
            {
                "provider_id": "010",
                "is_fraud": True,
                "fraud_ring_id": -1,
                "fraud_type": ['a "b", \\', " upcoding", ""],
            },
        ],
        "patients": [
            {"patient_id": f"P{age}", "age": age, "state": "ca", "gender": "m"}
            for age in (4, 5, 18, 19)
        ],
        "claims": [
            {
                "claim_id": f"X{i}",
                "received_at": _DEFAULT_TIMESTAMP,
                "provider_id": "007",
                "billed_amount": amount,
                "units": -i,
            }
            for i, amount in enumerate(amounts)
        ]
        + [
            {
                "claim_id": "MOVED",
                "received_at": _DEFAULT_TIMESTAMP,
                "provider_id": "008",
                "allowed_amount": "-1.00",
            },
            {
                "claim_id": "MOVED",
                "received_at": "2024-04-01 00:00:00.000001",
                "provider_id": " 009",
            },
            {
                "claim_id": "CODED",
                "received_at": _DEFAULT_TIMESTAMP,
                "hcpcs_code": "all",
                "is_fraud": True,
                "units": 2**31 - 1,
            },
        ],
        "submissions": [
            {
                "claim_id": date_str,
                "received_at": _DEFAULT_TIMESTAMP,
                "service_date": date_str,
                "patient_id": f"P{age}",
                "service_hour": 8,
            }
            for date_str, age in [
                ("2024-1-5", 4),
                ("0000-01-01", 5),
                ("2024-02-29", 18),
                ("2024-01-01 ", 19),
            ]
        ],
        "claims_csv": [
            {"file_name": "odd.csv", "raw_line": line}
            for line in (
                claim_line(
                    units='"-0"',
                    is_fraud="tRUE",
                    hcpcs_description='"a ""b"",\nc"',
                    provider_state='""',
                ),
                claim_line(billed_amount="7.5"),
                claim_line(units="2147483648"),
                claim_line(billed_amount="1.005"),
                claim_line(billed_amount="10000000000000000"),
                claim_line(received_at="2025-07-01 24:00:00"),
                claim_line(claim_id="", units=" 1"),
                claim_line(claim_id='""'),
                claim_line(hcpcs_code='97"153'),
                claim_line(hcpcs_code='"97"153'),
                claim_line() + ",",
                " ",
            )
        ],
        "network_edges": [
            {"source_id": "007", "target_id": target, "weight": weight}
            for target, weight in [
                ("007", 50.0),
                ("008", math.nan),
                (" 009", math.inf),
                ("nobody", -2.0),
            ]
        ]
        + [
            {"source_id": "008", "target_id": target, "weight": 3.0}
            for target in (" 009", "008")
        ],
        "exclusions": [
            {
                "excldate": date_str,
                "specialty": "mental",
                "general": "health",
                "npi": "\t009 ",
                "busname": " \x0b",
            }
            for date_str in date_strings
        ]
        + [
            {
                "firstname": "é" * 60,
                "busname": "B",
                "npi": " ",
                "specialty": "",
                "excltype": "1128A1",
            }
        ],
        "utilization": [
            {
                "data_year": "2019",
                "rndrng_npi": "009\n",
                "hcpcs_cd": "97151",
                "tot_srvcs": text,
                "avg_sbmtd_chrg": text,
            }
            for text in valid_numbers + invalid_numbers
        ],
        "utilization_csv": [
            {"data_year": "0999", "raw_line": line}
            for line in (
                utilization_line('"97151"', name='"A, ""B"""'),
                utilization_line("97151", fields=18),
                utilization_line("97151", fields=40),
                utilization_line("97151 "),
                utilization_line("X", npi="97151"),
                utilization_line("97151", name='O"HARA'),
            )
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write a copy of the tables in ``source_dir`` with edge cases injected, and return its path."""
    tables = {}
    for name, schema in TABLES.items():
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        non_nullable = _NON_NULLABLE_COLUMNS.get(name, schema.keys())
        for row in rows:
            # Seed with the row's key so that exact duplicates of a claim stay identical.
            rng = random.Random(repr([row[column] for column in sorted(non_nullable)]))
            row.update(
                {
                    column: None
                    for column in schema
                    if column not in non_nullable and rng.random() < 0.04
                }
            )
        for serial_id, row in enumerate(
            _build_edge_case_rows().get(name, []), start=10**6
        ):
            rows.append(
                {**row, **dict.fromkeys(_SERIAL_COLUMNS & schema.keys(), serial_id)}
            )
        tables[name] = rows + (rows[::7] if "received_at" in schema else [])
    return write_data_folder(output_dir, **tables)
