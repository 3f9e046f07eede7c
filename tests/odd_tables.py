"""A small synthetic job board dataset covering every data quality issue the table schemas allow."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

ROOT = "https://board.example"
NAN, INFINITY = float("nan"), float("inf")
START = datetime(2024, 1, 1, 23, 30)
SKILLS = [
    "sql",
    "Java",
    "JIRA",
    "żuraw",
    "Testing",
    "a.b c",
    'say "hi", ok',
    "job_id",
    "🚀",
    "ｚ",
    "back\\slash",
    "",
]
SKILLS += [f"skill{i}" for i in range(8)]
NOISE_TAGS = ["spec", "Other", "NONE", "french", "langElvish", None]
TITLES = ["Młodszy księgowy", "Dev 🚀", "Tester, senior", "", None]
LEVEL_TEXTS = [
    "Mid",
    "mid//SENIOR",
    "Senior",
    "Trainee",
    "Expert",
    "Senior ",
    "Lead",
    "",
    None,
]
CATEGORIES = [
    "Kategoria: Backend",
    "Kategoria:backend",
    'Kategoria: a,"b"\nc ',
    "Kategoria: AI",
    "N/A",
    None,
]
SALARY_TERMS = ["B2B lub UoP", "NA RĘKĘ", "na reke", "b2b", "", None]
SALARY_AMOUNTS = [
    9000.0,
    10000.0,
    15001.0,
    12000.5,
    21000.0,
    18000.0,
    2.0,
    0.0,
    -1.0,
    NAN,
    INFINITY,
    None,
]


def link(offer_id: int, city: str = "a") -> str:
    return f"/pl/job/dev-{city}-id{offer_id}"


def build_offer_html(
    title: str | None,
    salary: str = "10 000 - 12 000 PLN (UoP)",
    tags=(),
    equipment=(),
    seniority="Mid",
) -> str:
    heading = "" if title is None else f"<h1>{title}</h1>"
    tag_items = "".join(
        f'<li class="ng-star-inserted"><span>{tag}</span></li>' for tag in tags
    )
    return (
        f'<div id="posting-header">{heading} <a>Acme, Inc.</a></div><aside>Kategoria: <a>Backend</a>, x</aside>'
        f'<div id="posting-seniority"><i class="ng-star-inserted">{seniority}</i></div>'
        f'<div class="salary">{salary.replace(" 000", "&nbsp;000")}</div><ul class="mb-0">{tag_items}</ul>'
        f'<p id="posting-equipment">Sprzęt {" ".join(equipment)} more</p>'
    )


def build_listing_html(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">x</a>' for href in hrefs)


def build(seed: int = 7) -> dict[str, list]:
    """Generate rows for all twelve input tables. Offer 0 is a hot key with about a third of each skewed table."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_offer_id(num_offers: int = 70) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(num_offers)

    def sample_timestamp() -> datetime:
        return START + timedelta(hours=12 * rng.randrange(60))

    def add_duplicates_and_shuffle(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    dim_skills = [
        (key, f"Tag{key}", skill) for key, skill in enumerate(SKILLS + NOISE_TAGS)
    ]
    dim_skills += [
        (90, "TAG1", "later entry"),
        (91, "R&amp//D", "sql"),
        (-1, "tag2", "skill0"),
    ]
    tags = [tag for _, tag, _ in dim_skills] + [
        "tag0",
        "r&amp;d",
        "Żółć",
        "żÓŁĆ",
        "zolc",
        "x" * 3000,
    ]

    listing_pages = []
    for fetch_id in range(90):
        hrefs = [
            choice(
                [
                    link(sample_offer_id(120), choice("ab")),
                    "/pl/backend",
                    "",
                    "/pl/job/plain",
                ]
            )
            for _ in range(6)
        ]
        category = choice(["backend", "hr", "Backend", "unknown"])
        page = choice([0, 1, 2, 3, 4, 6, 99, 100])
        html = choice(
            [build_listing_html(*hrefs)] * 7
            + [None, "", f"<!--{build_listing_html(link(1))}-->"]
        )
        listing_pages.append(
            (
                fetch_id,
                choice([1, 2]),
                category,
                page,
                f"{ROOT}/{fetch_id}",
                html,
                sample_timestamp(),
            )
        )
    listing_pages.append((99, 3, "hr", 100, ROOT, build_listing_html(link(500)), START))

    offer_pages = []
    for fetch_id in range(150):
        salary = choice(
            [
                "10 000 - 12 000 PLN (UoP)",
                "18000 PLN (B2B)",
                "9000–2",
                "85,50 PLN",
                "hidden",
                "0",
            ]
        )
        html = build_offer_html(
            choice(TITLES),
            salary,
            rng.sample(tags, rng.randrange(4)),
            ["PC"] * rng.randrange(3),
        )
        offer_pages.append(
            (
                fetch_id,
                ROOT + link(sample_offer_id(120), choice("ab")),
                choice([html] * 9 + [None]),
                sample_timestamp(),
            )
        )

    job_links = [(None,) * 6]
    for _ in range(200):
        offer_id = sample_offer_id(100)
        row = (
            f"id{offer_id}",
            link(offer_id, choice("aab")),
            choice(["hr", "HR", ""]),
            1,
            "[it's]",
            rng.randrange(-5, 9000),
        )
        job_links.append(tuple(None if rng.random() < 0.08 else value for value in row))

    raw_offers = [
        {
            "job_link": link(offer_id, city),
            "job_id": f"id{offer_id}",
            "collect_date": date(2023, 12, 25) + timedelta(days=rng.randrange(40)),
            "title": (title := choice(TITLES)),
            "company": choice(
                [f"{title} Acme", f"{title}   Żuk &amp; Co ", title, None]
            ),
            "category": choice(CATEGORIES),
            "seniority": choice(LEVEL_TEXTS),
            "salary_low": choice(SALARY_AMOUNTS) if offer_id else 9000.0,
            "salary_high": choice(SALARY_AMOUNTS),
            "salary_details": choice(SALARY_TERMS),
        }
        for offer_id in range(60)
        for city in ("ab" if offer_id % 4 == 0 else "a")
    ]

    def sample_foreign_keys() -> tuple[str, str]:
        offer_id = sample_offer_id()
        return f"id{choice([offer_id] * 9 + [offer_id + 1])}", link(
            offer_id, choice("aaab")
        )

    raw_skills = [
        (3 * i - 10, *sample_foreign_keys(), choice([*tags, "", None, f"new{i}"]))
        for i in range(700)
    ]
    raw_equipment = [
        (*sample_foreign_keys(), choice(["PC", '24" [LCD]', "", None]))
        for _ in range(120)
    ]

    seniority_labels = [
        "1. Trainee",
        "3. Junior",
        "5. Mid",
        "5. MID",
        "7. Senior",
        "Manager",
        "10. Guru",
        "None",
        None,
    ]
    dim_seniority = [
        *enumerate(seniority_labels),
        (20, "9. Expert"),
        (21, "8. Senior-Expert"),
    ]
    categories = [
        ("Backend", "DEV"),
        ("backend", "DEV"),
        ("Testing", "dev"),
        ("AI", "a.b, c"),
        ("Łączność", None),
    ]
    dim_categories = [
        (key, *row)
        for key, row in enumerate([*categories, ("Languages", ""), (None, "UNUSED")])
    ]
    dim_jobs = []
    fact_skills = [(None, 0), ("1", None), ("missing", 0), ("2", 555)]
    for offer_id in range(420):
        seniority_key = choice([*range(5)] * 4 + [5, 6, 7, 8, 77, None])
        skill_keys = rng.sample(range(26), choice([0, 1, 2, 3, 4, 5, 9]))
        salary_low = (
            4000
            + 2500 * min(seniority_key or 0, 5)
            + 3000 * (0 in skill_keys)
            + rng.randrange(3000)
            + 0.1
        )
        salary_range = choice(
            [(salary_low, salary_low + 2000)] * 40
            + [
                (salary_low, 80000.0),
                (-1.0, -1.0),
                (salary_low, 2.0),
                (NAN, NAN),
                (salary_low, None),
            ]
        )
        dim_jobs.append(
            (
                f"{offer_id:03}",
                *salary_range,
                seniority_key,
                choice([*range(6)] * 4 + [6, 88, None]),
            )
        )
        fact_skills += [(f"{offer_id:03}", key) for key in skill_keys]
    # Edge cases: one seniority level has a single offer, and another has zero salary variance.
    dim_jobs += [
        ("lone", 30000.0, 30000.0, 20, 0),
        *((job_id, 25000.0, 25001.0, 21, 0) for job_id in ("twin a", " b ")),
    ]
    fact_skills += [("lone", 0), ("twin a", 24), *[(" b ", 1)] * 600]

    user_profiles = [
        (-5, 9, SKILLS, None),
        (-4, 9, SKILLS[2:], []),
        (-3, 9, None, [None]),
        (-2, 7, [], None),
    ]
    for profile_id in range(36):
        input_skills = rng.sample(
            [*SKILLS, " sql ", "\tsql", "Sql", "unheard of", None], rng.randrange(7)
        )
        segments = choice(
            [None, [], ["DEV"], ["DEV", "dev", "DEV", None], ["UNUSED"], ["", "a.b, c"]]
        )
        random_profile = (
            profile_id,
            choice([1, 2, 3, 5, 5, 7, 9, 0, 10, None]),
            input_skills,
            segments,
        )
        user_profiles.append(
            random_profile
            if profile_id % 3
            else (profile_id, 7, ["SQL", "JAVA"], ["DEV"])
        )

    return {
        "listing_pages": add_duplicates_and_shuffle(listing_pages),
        "offer_pages": add_duplicates_and_shuffle(offer_pages),
        "job_links": add_duplicates_and_shuffle(job_links),
        "raw_offers": raw_offers,
        "raw_skills": rng.sample(raw_skills, len(raw_skills)),
        "raw_equipment": add_duplicates_and_shuffle(raw_equipment),
        "fact_skills": add_duplicates_and_shuffle(fact_skills),
        "dim_jobs": dim_jobs,
        "dim_skills": dim_skills,
        "dim_seniority": dim_seniority,
        "dim_categories": dim_categories,
        "user_profiles": user_profiles,
    }
