"""Small edge-case versions of all input tables, covering nulls, duplicates, ties and boundary values.

All rows are synthetic test data, including the deliberately malformed text.
"""

import random
from datetime import date, datetime, time, timedelta

_random = random.Random(7)

_FIRST = date(2023, 12, 10)
_LAST = date(2024, 4, 30)
_SHOP_IDS = (-5, 0, 1, 2, 3, 4, 5, 6, 7, 8, 2**62)
_USER_IDS = (None, -1, 0, 7, 8, 9, 2**40, 2**63 - 1)
# Times exactly 30 or 60 minutes apart, one microsecond off those boundaries, and inside a daylight-saving gap.
_TIMES_OF_DAY = (
    *(
        "00:00",
        "00:30",
        "01:00",
        "01:00:00.000001",
        "02:00",
        "02:30",
        "03:00",
        "11:59:59.5",
    ),
    *(
        "12:00",
        "12:30",
        "13:00",
        "13:00:00.000001",
        "23:00",
        "23:30",
        "23:59:59.999999",
    ),
)
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "Aston",
        "aston",
        " Aston ",
        "Café",
        "Café",
        "null",
        "\U0001f35c",
    ),
    *(
        'a,"b"',
        '""',
        "back\\slash\\",
        'ends \\"',
        "line\nfeed",
        "carriage\r\nreturn\r",
        "#\ttab",
        "x" * 5000,
    ),
)
VALID_TIMESTAMP_CASES = {
    "2024-02-29": datetime(2024, 2, 29),
    "  2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
    "2023-12-31 23:59:59.999999": datetime(2023, 12, 31, 23, 59, 59, 999999),
    "2024-01-01 00:00:00.5": datetime(2024, 1, 1, 0, 0, 0, 500000),
    "0001-01-01": datetime(1, 1, 1),
    "1582-10-10 10:10:10": datetime(1582, 10, 10, 10, 10, 10),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
}
MALFORMED_TIMESTAMPS = (
    *(
        "0000-01-01",
        "2023-02-29",
        "1900-02-29",
        "2024-13-01",
        "2024-00-10",
        "2024-1-1",
        "2024-01",
        "01/02/2024",
    ),
    *(
        "2024-01-01 24:00:00",
        "2024-01-01 10:60:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        "2024-01-01T",
    ),
    *(
        "2024-01-01t10:00:00",
        "2024-01-01  10:00:00",
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00.1234567",
    ),
    *(
        "2024-01-01 10:00:00Z",
        "2024-01-01\n",
        "\t2024-01-01",
        " ",
        "２０２４-01-01",
        "now",
    ),
)


def _random_timestamp(day: date) -> datetime:
    return datetime.combine(day, time.fromisoformat(_random.choice(_TIMES_OF_DAY)))


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]


def _generate_shop_events(
    shop_id: int | None, days: list[date], open_probability: float, most: int = 4
) -> list[tuple]:
    open_days = [day for day in days if _random.random() < open_probability]
    return [
        (shop_id, _random.choice(_USER_IDS), _random_timestamp(d))
        for d in open_days
        for _ in range(_random.randint(1, most))
    ]


def _generate_event_log() -> list[tuple]:
    days = _date_range(_FIRST, _LAST)
    rows = [
        *_generate_shop_events(-5, days, 1.0, most=30),
        *_generate_shop_events(0, days, 0.98),
        *_generate_shop_events(1, days, 0.96),
        *_generate_shop_events(
            2, days[:30] + days[33:60] + days[62:90] + days[95:-4], 1.0
        ),
        *_generate_shop_events(3, days[:-3], 1.0),
        *_generate_shop_events(4, days[70:], 1.0),
        *_generate_shop_events(5, days, 0.3),
        *_generate_shop_events(6, days[-16:], 1.0),
        *_generate_shop_events(
            7, _date_range(date(1969, 12, 10), date(1970, 1, 20)), 1.0
        ),
        *_generate_shop_events(2**62, [date(2023, 1, 1), *days[40:100]], 1.0),
        *_generate_shop_events(None, days[:40], 1.0),
        *((8, 7, datetime.combine(day, time(9))) for day in days[100:]),
        *(
            (shop_id, user_id, None)
            for shop_id in (1, 99, None)
            for user_id in (7, None)
        ),
    ]
    rows += _random.sample(rows, 200)
    _random.shuffle(rows)
    return rows


def _generate_shop_attributes() -> tuple:
    def pick(*values):
        return _random.choice(values)

    amount = pick(None, 0.0, -1.5, 0.1 + 0.2, 1e300)
    numeric_values = (
        pick(None, 1, 1, 2),
        amount,
        pick(None, 0, 4),
        pick(None, -3, 48210),
        pick(None, 2),
    )
    return (
        pick(*EDGE_CASE_STRINGS[:8]),
        *numeric_values,
        pick(None, "", "food", "Food"),
        pick(None, "bakery"),
        pick(*EDGE_CASE_STRINGS),
    )


def _shops() -> list[tuple]:
    rows = [
        (shop_id, *_generate_shop_attributes())
        for shop_id in (-5, 0, 0, 2, 3, 4, 4, 5, 6, 7, 8, 2**62, 77, None, None)
    ]
    return [
        *rows,
        rows[0],
        rows[1],
        *((8, *rows[10][1:-1], text) for text in EDGE_CASE_STRINGS),
    ]


def _generate_event_feed() -> list[tuple]:
    rows = []
    for feed_id in range(900):
        received_at = _random_timestamp(date(2024, 5, _random.randint(1, 3)))
        delay_days = _random.choice([0, 0, 0, 0, 1, 1, -1, _random.randint(2, 150)])
        event_time = (
            None
            if feed_id % 97 == 0
            else _random_timestamp(received_at.date() - timedelta(delay_days))
        )
        log_name = _random.choice(["pay", "view"] * 10 + ["PAY", "click"])
        rows.append(
            (
                feed_id,
                received_at,
                log_name,
                _random.choice((*_SHOP_IDS, 55, None)),
                _random.choice(_USER_IDS),
                event_time,
            )
        )
    rows += [(900, *rows[1][1:]), (901, datetime(2024, 5, 4), "click", 1, 1, None)]
    return rows + _random.choices(rows, k=100)


def _generate_shop_revisions() -> list[tuple]:
    timestamps = [
        None,
        *(
            _random_timestamp(day)
            for day in _date_range(_FIRST, _LAST)[::20]
            for _ in range(2)
        ),
        datetime(2024, 2, 1),
    ]
    rows = []
    for revision_id in range(40):
        shop_id = _random.choice((-5, 0, 1, 2, 5, 88, None))
        is_deleted = _random.random() < 0.25
        revision = (revision_id, shop_id, _random.choice(timestamps), is_deleted)
        rows.append(
            revision + ((None,) * 9 if is_deleted else _generate_shop_attributes())
        )
    return rows + rows[::7]


def _generate_probes() -> list[tuple]:
    log_names = ("pay", "view", "pay", "view", "PAY", None)
    days = (None, *_date_range(_FIRST, _LAST)[::30])
    return [
        (
            n,
            _random.choice(log_names),
            _random.choice((*_SHOP_IDS, None)),
            _random.choice(days),
        )
        for n in range(300)
    ]


def _generate_mixed_events() -> list[tuple]:
    event_types = ("purchase", "purchase", "Purchase", "view", "", None)
    timestamps = (
        None,
        *map(_random_timestamp, _date_range(date(1969, 12, 1), date(1970, 2, 15))),
    )
    return [
        (
            _random.choice(_USER_IDS),
            _random.choice(event_types),
            _random.choice(timestamps),
        )
        for _ in range(400)
    ]


TABLES = {
    "user_pay": _generate_event_log(),
    "user_view": [*_generate_event_log(), (66, 7, datetime(2024, 5, 20))],
    "shop_info": _shops(),
    "event_feed": _generate_event_feed(),
    "pay_export": [
        (1, None, text)
        for text in (None, "", "   ", *VALID_TIMESTAMP_CASES, *MALFORMED_TIMESTAMPS)
    ]
    * 2,
    "shop_revisions": _generate_shop_revisions(),
    "history_probes": _generate_probes(),
    "events": _generate_mixed_events(),
}
