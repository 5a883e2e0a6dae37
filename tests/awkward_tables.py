"""Small versions of all input tables, filled with the edge cases their schemas allow.

All data is synthetic, including the names, emails and malformed values.
"""

import random
from datetime import date, timedelta

from tests.support import parse_local_time, write_tables

CAMPAIGNS = [
    (1, "a_first", "Core_Product_A", "primary", 4),
    (2, "a_second", "Core_Product_A", "primary", 4),
    (3, "b_only", "Core_Product_B", "primary", 3),
    (4, "c_only", "Core_Product_C", "primary", 16),
    (5, "d_only", "Core_Product_D", "secondary", 0),
    (6, "by_hand", "Manual", "manual", 20),
    (7, "leadless", "Core_Product_F", "secondary", 20),
    (8, "never_dialled", "Core_Product_E", "secondary", 20),
]
HOT_LEAD = 1

_LEAD_IDS = range(1, 420)
_AGENT_IDS = range(1, 31)
_SEGMENTS = ["north", "south", "North", "", "são_joão", "east", "west"]
_CHANNELS = ["ads", "Ads", "referral", ""]
_SHIFTS = ["morning", "Morning", "evening"]
_GRADES = [
    "Q1",
    "q2",
    "Q2",
    "Q3",
    "Q4",
    "Q1 (under review)",
    "Q4/q1",
    "Inactive",
    "trainee",
    None,
]
_MALFORMED_RATES = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "#DIV/0!",
    "12,5",
    "12.5%",
    "12d",
    "0x1p3",
    "١٢",
    " 7.5\t",
    "+8",
    "-3.25",
    "1.5e1",
    ".5",
    "6.",
    "140",
    "0",
    "4\n",
    "1 2",
    " 9",
]
_FUNNEL_STEPS = [
    "lead",
    "lead",
    "prospect",
    "prospect",
    "qualified",
    "opportunity",
    "opportunity_won",
    "Prospect",
    "lead ",
    "OPPORTUNITY",
    "pre_opportunity",
    "",
]


def write_edge_case_tables(output_dir, seed=7):
    """Write the edge case tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        campaign_map=CAMPAIGNS,
        attempts_raw_data=_inject_nulls_and_duplicates(
            rng, _generate_dials(rng), never_null={0, 11}
        ),
        mailing=_inject_nulls_and_duplicates(rng, _generate_imports(rng)),
        obt_supply=_inject_nulls_and_duplicates(
            rng, _generate_funnel_events(rng), never_null={9}
        ),
        dialer_users=_inject_nulls_and_duplicates(rng, _generate_accounts(rng)),
        dim_user=[
            (key, rng.choice([*_make_email_variants(key % 28), None, ""]))
            for key in range(1, 50)
        ],
        segment_sheet=[
            (name, rng.uniform(0, 90)) for name in [*_SEGMENTS[:-1], "retired"]
        ],
        analyst_score_sheet=[_generate_score_row(rng, index) for index in range(60)],
        analyst_rate_sheet=[_generate_rate_row(rng, index) for index in range(2, 62)],
        capacity_plan=_generate_capacity_plan(rng),
        shift_roster=_inject_nulls_and_duplicates(
            rng, _generate_roster(rng), never_null={0, 1}
        ),
        redial_trial=_inject_nulls_and_duplicates(rng, _generate_trial_draws(rng)),
    )


def _inject_nulls_and_duplicates(rng, rows, never_null=()):
    """Set random values to null, duplicate some rows and shuffle the result."""
    rows = [
        tuple(
            None if i not in never_null and rng.random() < 0.03 else v
            for i, v in enumerate(row)
        )
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 12)
    rng.shuffle(rows)
    return rows


def _make_email(analyst_index):
    return f"josé.{analyst_index}@floor.example"


def _make_email_variants(analyst_index):
    return [_make_email(analyst_index)] * 4 + [
        _make_email(analyst_index).upper(),
        f" {_make_email(analyst_index)}",
    ]


def _random_timestamp(rng, first_day, num_days):
    """Sample a timestamp from a coarse grid, so ties, midnights and exact gaps are common."""
    minutes = rng.choice([0, 15, 30, 60, 540, 570, 600, 1290, 1425])
    jitter_micros = rng.choice([0, 0, 0, 1, -1, 500_000])
    offset = timedelta(
        first_day + rng.randrange(num_days), minutes=minutes, microseconds=jitter_micros
    )
    return parse_local_time("2025-09-28") + offset


def _get_first_day(lead_id):
    return lead_id * 37 % 100


def _pick_campaign(rng, lead_id):
    return (
        [1, 1, 2, 3, 3, 4, 5][lead_id % 7]
        if rng.random() < 0.85
        else rng.choice([1, 3, 6, 99])
    )


def _generate_dials(rng):
    calls = [
        (
            lead_id,
            _pick_campaign(rng, lead_id),
            _random_timestamp(rng, _get_first_day(lead_id), 9),
        )
        for lead_id in _LEAD_IDS[:380]
        for _ in range(rng.choice([1, 2, 3, 4, 5, 9]))
    ]
    calls += [
        (HOT_LEAD, rng.choice([1, 2, 3, 6]), _random_timestamp(rng, 0, 110))
        for _ in range(800)
    ]
    calls += [
        (None, rng.choice([1, 7]), _random_timestamp(rng, 0, 110)) for _ in range(60)
    ]
    rows = []
    for attempt_id, (lead_id, campaign_id, started_at) in enumerate(calls):
        ended_at = started_at + timedelta(
            seconds=rng.choice([-5, 0, 0.6, 45, 1000, 2000])
        )
        wrap_ended_at = rng.choice(
            [None, ended_at + timedelta(seconds=rng.choice([1, 30, 100_000]))]
        )
        rows.append(
            (
                attempt_id,
                rng.choice([1, rng.choice(_AGENT_IDS), rng.randrange(40)]),
                attempt_id // 2,
                campaign_id,
                lead_id,
                rng.choice([2, 2, 1, 1, 5, 9, 137, 628]),
                rng.choice(["trunk_a", "TRUNK_A ", " ", "trunk_é", "\ttrunk_a"]),
                "list",
                started_at,
                ended_at,
                wrap_ended_at,
                started_at + timedelta(hours=rng.choice([1, 1, 1, 24, 25, 300])),
            )
        )
    return rows


def _generate_imports(rng):
    rows = [
        (
            lead_id,
            _pick_campaign(rng, lead_id),
            rng.choice(["a", "B", "", "é", "📞\n"]),
            _random_timestamp(rng, _get_first_day(lead_id) - 2, rng.choice([1, 3, 12])),
        )
        for lead_id in _LEAD_IDS
        for _ in range(rng.choice([0, 1, 1, 2, 4]))
    ]
    return rows + [
        (HOT_LEAD, 1, "again", _random_timestamp(rng, 0, 90)) for _ in range(120)
    ]


def _generate_funnel_events(rng):
    def make_event(lead_id, step, step_date):
        return (
            lead_id,
            rng.choice("xy"),
            rng.choice(_CHANNELS),
            rng.choice(_SEGMENTS),
            rng.choice("pq"),
            rng.choice("uv"),
            step,
            step_date,
            rng.choice([None, 3, rng.randrange(60)]),
            parse_local_time(step_date.isoformat()) + timedelta(rng.choice([1, 1, 20])),
        )

    start_date = date(2025, 9, 28)
    rows = [
        make_event(
            lead_id,
            rng.choice(_FUNNEL_STEPS),
            start_date + timedelta(_get_first_day(lead_id) + day_offset),
        )
        for lead_id in _LEAD_IDS
        for day_offset in rng.choices(
            [-400, -3, -3, 0, 2, 6, 14, 20], k=rng.randrange(9)
        )
    ]
    return rows + [
        make_event(HOT_LEAD, "opportunity", start_date + timedelta(d))
        for d in (9, 9, 30, 70)
    ]


def _generate_accounts(rng):
    rows = [
        (
            agent_id,
            rng.choice(["Ana", "Álvaro", "zé"]),
            f"login{agent_id}",
            rng.choice(_make_email_variants(agent_id % 26)),
        )
        for agent_id in _AGENT_IDS
        for _ in range(rng.choice([1, 1, 3]))
    ]
    edge_case_emails = {
        31: "",
        32: "no-at-sign",
        33: "a@b@c",
        34: None,
        None: _make_email(3),
    }
    return rows + [
        (agent_id, "Odd", "odd", email) for agent_id, email in edge_case_emails.items()
    ]


def _generate_score_row(rng, analyst_index):
    score_30d = rng.choice([None, 0.0, rng.uniform(0, 80), rng.uniform(0, 80)])
    return (
        _make_email(analyst_index),
        rng.choice([0.0, rng.expovariate(0.05)]),
        score_30d,
        rng.choice([None, 0, 4, 9]),
    )


def _generate_rate_row(rng, analyst_index):
    rates = [
        (
            rng.choice(_MALFORMED_RATES)
            if rng.random() < 0.4
            else f"{rng.uniform(0, 30):.2f}"
        )
        for _ in range(6)
    ]
    return _make_email(analyst_index), rng.choice(_GRADES), rng.choice(_GRADES), *rates


def _generate_capacity_plan(rng):
    rows = [
        (
            site_id,
            shift,
            product,
            rng.choice([0, 1, 1, 2, 5]),
            rng.uniform(200, 9000),
            rng.uniform(1, 12),
            rng.uniform(0.05, 0.1),
            rng.choice([None, 0.0, 0.5, 0.55, 1.0]),
        )
        for site_id in range(1, 6)
        for shift in _SHIFTS
        for product in ("Core_Product_A", "Core_Product_B", "Core_Product_C")
        if rng.random() < 0.85
    ]
    return rows + [
        (7, "morning", "core_product_a", 3, 100.0, 5.0, 0.1, None),
        (7, "morning", "Core_Product_A", -3, 100.0, 5.0, 0.1, None),
        (7, "morning", "Core_Product_B", 3, 100.0, 5.0, 0.1, 1.5),
        (7, "morning", "Core_Product_C", 3, float("nan"), 5.0, 0.1, None),
        (7, "evening", "Core_Product_A", 3, 100.0, float("inf"), 0.1, None),
        (7, "evening", "Core_Product_C", 2, 0.0, 0.0, 0.1, None),
        (8, "night", "Core_Product_B", 3, 100.0, 5.0, 0.1, 0.5),
    ]


def _generate_trial_draws(rng):
    start_time = parse_local_time("2025-09-25 23:00")
    return [
        (
            lead_id,
            rng.choice([1, 1, 2, 3, 4, 5, 6, 8, 99]),
            start_time + timedelta(3 * rng.randrange(20)),
            rng.choice([-1, 0, 1, 2, 3, 4, 4, 4, 120]),
        )
        for lead_id in [*_LEAD_IDS] * 3 + [HOT_LEAD] * 600
    ]


def _generate_roster(rng):
    return [
        (
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
            rng.choice([*_SHIFTS, "morning", "sunday"]),
            rng.choice(_make_email_variants(rng.randrange(70))),
        )
        for _ in range(260)
    ]
