"""Edge-case test data. All records and malformed lines are synthetic."""

import math
import random
from datetime import datetime

from tests.support import make_incident, make_export_lines, make_message

VALID_TIMESTAMPS = {
    "01/01/2001 12:05:00 AM": datetime(2001, 1, 1, 0, 5),
    "01/07/2001 12:05:00 PM": datetime(2001, 1, 7, 12, 5),
    "02/29/2004 01:05:00 pm": datetime(2004, 2, 29, 13, 5),
    "02/29/2000 11:59:59 Pm": datetime(2000, 2, 29, 23, 59, 59),
    "04/02/2006 02:30:00 aM": datetime(2006, 4, 2, 2, 30),
    "03/10/2019 02:30:00 AM": datetime(2019, 3, 10, 2, 30),
    "03/10/2019 03:30:00 AM": datetime(2019, 3, 10, 3, 30),
    "11/03/2019 01:30:00 AM": datetime(2019, 11, 3, 1, 30),
    "11/03/2019 02:30:00 AM": datetime(2019, 11, 3, 2, 30),
    "12/31/2015 11:59:59 PM": datetime(2015, 12, 31, 23, 59, 59),
    "01/01/2016 12:00:00 AM": datetime(2016, 1, 1),
}
INVALID_TIMESTAMPS = (
    None,
    "",
    "pending",
    "02/30/2008 09:00:00 AM",
    "02/29/1900 09:00:00 AM",
    "04/31/2008 09:00:00 AM",
    "13/01/2008 09:00:00 AM",
    "00/01/2008 09:00:00 AM",
    "01/00/2008 09:00:00 AM",
    "01/01/0000 09:00:00 AM",
    "01/01/2008 00:30:00 AM",
    "01/01/2008 13:00:00 PM",
    "01/01/2008 09:60:00 AM",
    "01/01/2008 09:00:60 AM",
    "1/1/2008 9:00:00 AM",
    " 1/01/2008 09:00:00 AM",
    "+1/01/2008 09:00:00 AM",
    "01/01/-008 09:00:00 AM",
    "01/01/2008 09:00:0. AM",
    "01/01/2008 09:00:0  AM",
    "01/01/2008 09:00:00 AM ",
    "01/01/2008 09:00:00 AM\n",
    " 01/01/2008 09:00:00 AM",
    "01/01/2008 09:00:00",
    "01-01-2008 09:00:00 AM",
    "01/01/2008 09:00:00 XM",
    "٠١/01/2008 09:00:00 AM",
    "é/01/2008 09:00:00 AM",
    "2009-11-12T02:30:00",
)
EDGE_CASE_STRINGS = (
    "",
    " ",
    "0",
    "007",
    "NaN",
    "null",
    "\\N",
    " STREET",
    "street ",
    "café",
    "café",
    "Ａ",
    "\U0001f6a8",
    'LIST "B", \\',
    '"',
    '""',
    "#note",
    "two\nlines",
    "dos\r\nline\r",
    "\ttab\x00nul",
    "﻿mark",
    "long " * 3000,
)
TEXT_COLUMNS = (
    "case_number",
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "fbi_code",
)

HEADER = (
    "ID,Date,IUCR,Primary Type,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,"
    "FBI Code,X Coordinate,Y Coordinate,Latitude,Longitude,Updated On"
)


def _generate_random_data(rng):
    """Generate random incident fields, using low-cardinality categories so that counts often tie."""
    district = rng.choice([1, 2, 10])
    return {
        "date_text": rng.choice(list(VALID_TIMESTAMPS)),
        "block": rng.choice("ABCDEF"),
        "primary_type": rng.choice(["THEFT", "THEFT", "BATTERY", "FRAUD", "Theft"]),
        "location_description": rng.choice(
            ["STREET", "RESIDENCE", "RESIDENCE-SHED", *"PQRST"]
        ),
        "arrest": rng.random() < 0.3,
        "domestic": rng.random() < 0.5,
        "beat": rng.choice([2, 10, 111, -4]),
        "district": district,
        "ward": rng.choice([0, 2, 7, 10]),
        "fbi_code": rng.choice(["06", "6", "04B"]),
        "x_coordinate": district * 700 + rng.uniform(-900, 900),
        "y_coordinate": rng.uniform(-900, 900),
    }


def incidents():
    rng = random.Random(7)
    overrides = [_generate_random_data(rng) for _ in range(150)]
    overrides += [{"date_text": text} for text in INVALID_TIMESTAMPS]
    overrides += [
        _generate_random_data(rng) | dict.fromkeys(TEXT_COLUMNS, text)
        for text in EDGE_CASE_STRINGS
    ]
    overrides += [
        _generate_random_data(rng) | {name: None} for name in list(make_incident(0))[1:]
    ]
    overrides += [dict.fromkeys(list(make_incident(0))[1:])]
    for value in (0.0, -0.0, math.nan, math.inf, -math.inf, -500.0, 499.999):
        overrides += [
            {"x_coordinate": value},
            {"y_coordinate": value},
            {"latitude": value},
        ]
    overrides += [
        {"district": 99, "x_coordinate": 9000.0},
        {"updated_on": datetime(2019, 3, 10, 2, 30, 0, 123456)},
    ]
    overrides += [
        {"case_number": "SAME", "latitude": zero, "updated_on": None}
        for zero in (0.0, -0.0)
    ]
    overrides += [{"case_number": "BOTH NAN", "latitude": math.nan, "ward": None}] * 2
    overrides += [
        {"case_number": "SHIFTED", "district": a, "ward": b}
        for a, b in ((2, None), (None, 2))
    ]
    overrides += [{"case_number": "EMPTY", "description": text} for text in ("", None)]
    ids = [-(2**63), 2**63 - 1, *range(1, len(overrides))]
    return [
        make_incident(incident_id, **fields)
        for incident_id, fields in zip(ids, overrides)
    ]


def make_feed():
    rng = random.Random(8)
    timestamps = [
        None,
        datetime(2018, 1, 1),
        datetime(2019, 1, 1),
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 6, 1),
    ]
    updates = [
        (
            rng.choice([1, 2, 3, *range(5, 25), *range(1000, 1020)]),
            _generate_random_data(rng) | {"updated_on": rng.choice(timestamps)},
        )
        for _ in range(90)
    ]
    updates += [
        (4, _generate_random_data(rng) | {"updated_on": rng.choice(timestamps)})
        for _ in range(50)
    ]
    updates += [
        (30 + n, {name: None}) for n, name in enumerate(list(make_incident(0))[1:])
    ]
    updates += [
        (2000 + n, dict.fromkeys(TEXT_COLUMNS, text))
        for n, text in enumerate(["", "0", "NEW", "\U0001f6a9"])
    ]
    updates += [
        (3000 + n, {"x_coordinate": x}) for n, x in enumerate([0.0, math.nan, math.inf])
    ]
    dates = [
        "02/22/2020 11:59:59 PM",
        "02/23/2020 12:00:00 AM",
        "01/01/2031 01:00:00 AM",
        "pending",
    ]
    updates += [(4000, {"date_text": text}) for text in dates]
    messages = [
        make_message(n, incident_id, **fields)
        for n, (incident_id, fields) in enumerate(updates)
    ]
    for message in messages[:140]:
        message["published_at"] = datetime(2020, rng.randint(1, 12), rng.randint(1, 28))
    messages += rng.sample(messages, 30)
    rng.shuffle(messages)
    return messages


def offense_codes():
    return [
        {
            "iucr": "0820",
            "primary_type": "THEFT",
            "description": "MINOR",
            "fbi_code": "06",
        },
        {"iucr": "007", "primary_type": "007", "description": None, "fbi_code": None},
        {"iucr": "", "primary_type": "", "description": "", "fbi_code": ""},
    ]


def record_line(
    incident_id,
    date="06/15/2010 09:00:00 AM",
    kind="THEFT",
    place="STREET",
    flag="true",
    **rest,
):
    """Build a CSV line with the columns in ``HEADER``."""
    beat = rest.get("beat", "111")
    x = rest.get("x", "1000")
    updated_on = rest.get("updated", "")
    return f"{incident_id},{date},0820,{kind},{place},{flag},false,{beat},1,2,32,06,{x},2000,44.3,-102.5,{updated_on}"


def make_export_files():
    numeric_fields = [
        "007",
        " 7 ",
        "7.0",
        "7.5",
        "7.",
        ".5",
        "+7",
        "-0",
        "1e3",
        "7d",
        "NaN",
        "?",
        "\t7",
        '"7"',
        '""',
        " ",
    ]
    numeric_fields += ["2147483648", "0" * 30 + "7", "9" * 400, "0"]
    locations = [
        '"A, B"',
        '"A ""B"", C"',
        '""""',
        '"""c"',
        '"""q"',
        '","',
        "back\\",
        '"back\\"',
        " STREET",
        '" STREET"',
    ]
    locations += [
        "  ",
        '" "',
        "",
        "0",
        "RESIDENCE",
        "\U0001f6a8",
        '"' + 'x"",' * 4000 + '"',
    ]
    malformed_locations = [
        '"open',
        'in"side',
        'in""side',
        '"closed"early',
        ' "spaced"',
        '"a" ',
        '"a"b"',
        '"""',
    ]
    return {
        1: [
            HEADER,
            *(
                record_line(n, date=text)
                for n, text in enumerate([*VALID_TIMESTAMPS, "pending", ""], start=1)
            ),
            record_line(20, date=" 06/15/2010 09:00:00 AM"),
            *(
                record_line(100 + n, beat=text, x=text)
                for n, text in enumerate(numeric_fields)
            ),
            *(
                record_line(200 + n, place=text)
                for n, text in enumerate(locations + malformed_locations)
            ),
            *(
                record_line(300 + n, flag=text)
                for n, text in enumerate(["TRUE", " False ", "t", "1", "yes", ""])
            ),
            *(
                record_line(text)
                for text in [
                    "",
                    "unknown",
                    "9223372036854775808",
                    "9223372036854775807",
                    "5.0",
                ]
            ),
            record_line(400, kind=""),
            record_line(500, kind="NEWEST", updated="01/01/2012 01:00:00 PM"),
            record_line(500, kind="OLDER", updated="01/01/2012 11:00:00 AM"),
            *[record_line(501)] * 2,
            *["", "   ", HEADER, "1,2", record_line(600) + ",", "," * 16],
        ],
        2: [HEADER],
        3: ["", HEADER, record_line(700)],
        4: ['ID,"Date', "1,2", ""],
        5: [
            ',"id",PRIMARY TYPE,Primary_Type,"Note, ""B""",',
            "0,500,UNDATED,second,01,true",
            "1,501,LATER,,-01,1",
        ],
        6: ["ID", "1", " ", "ID", '"2"', '""'],
        7: ["beat,code,size,flag,mixed", "1,08,1,True,1.5", "+2,09,2.50, false,x"],
        8: ["  "],
    }


def export_lines():
    """Return rows for the export files, plus a file whose line numbers have gaps and do not start at 1."""
    noncontiguous_lines = [
        (40, record_line(801)),
        (7, HEADER),
        (2**40, record_line(802)),
        (9, record_line(800)),
    ]
    return make_export_lines(make_export_files()) + [
        {"file_id": 9, "line_no": n, "line_text": text}
        for n, text in noncontiguous_lines
    ]
