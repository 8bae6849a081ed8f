"""Edge-case input tables. All texts, malformed response bodies and requests are synthetic test data."""

import itertools
import random

from tests.helpers import at, entry, hex_id, page, run

COURSE = "https://courses.example/learn/"
BOOK = "https://books.example"
WORDS = "maps rivers soil graphs spark data, data ΔΕΔΟΜΕΝΑ été мороз 地图 🎓 c++ the of intro tide kelp".split()


def make_edge_case_tables():
    return {
        "courses": courses(),
        "stored_recommendations": stored_recommendations(),
        "harvest_runs": harvest_runs(),
        "course_pages": course_pages(),
        "book_pages": book_pages(),
        "browse_requests": browse_requests(),
        "lookup_requests": lookup_requests(),
        "book_subjects": [
            {"subject": name} for name in ["political_science", "sci-fi", "ART", "art"]
        ],
        "stop_words": [{"word": word} for word in ["the", "of", "A"]],
    }


def courses():
    shared_link = {"link": f"{COURSE}maps"}
    edge_case_rows = [
        entry(1, None),
        entry(2, "", ""),
        entry(3, "", None),
        entry(4, "The a", "of"),
        entry(5, " \t", "\x0b\f\r\n"),
        entry(6, "  Two  spaces ", 'no break "quoted" back\\slash\nline end \t'),
        entry(7, "Intro to maps", "🎓" * 120, link=None),
        entry(8, "Intro to maps", "🎓" * 120, link=None),
        entry(9, "An intro", link=COURSE),
        entry(10, "An intro", link=COURSE, hours=800.000001),
        entry(
            11,
            "Unknown Title",
            "No description available",
            source_name="OpenLibrary",
            link=BOOK,
        ),
        entry(12, "long", "maps rivers soil " * 3000, link=""),
        entry(13, "maps", id="NOT-HEX"),
        entry(14, "maps", id="ABCDEFABCDEFABCDEFABCDEF"),
        # Versions of one work whose title changes and then reverts, including null and tied timestamps.
        *(
            entry(20 + n, title, "rivers", hours=hours, **shared_link)
            for n, (title, hours) in enumerate(
                zip("AABBAAC", [1, 2, 3, 3, 3, None, 900])
            )
        ),
        *(
            entry(30 + n, "maps", "rivers", category=None, hours=n, **shared_link)
            for n in range(2)
        ),
        *(entry(40 + n, "graphs spark", hours=700 + 5 * n) for n in range(8)),
        *(entry(60 + n, f"Motion {n % 9}", category="Physics") for n in range(25)),
        entry(50, "Tides", "", category="General", link=f"{COURSE}tides"),
        entry(
            51,
            "From the future",
            category="General",
            link=f"{COURSE}future",
            hours=9000,
        ),
        entry(52, "Timeless", category="General", link=f"{COURSE}timeless", hours=None),
    ]
    rng = random.Random(7)
    random_rows = [
        entry(
            100 + n,
            " ".join(rng.choices(WORDS, k=2)),
            " ".join(rng.choices(WORDS, k=rng.randrange(4))),
            rng.choice(
                ["maps", "maps", "maps", "General", "Maps", "maps ", "", "All", None]
            ),
            rng.choice([None, 5, 700, 720, 1000]),
            language=rng.choice(["en", "en", "EN", "", None]),
            level=rng.choice(["Unknown", "N/A", "All", None]),
            source_name=rng.choice(
                ["Coursera", "Coursera", "OpenLibrary", "OpenLibrary", None]
            ),
            link=f"{BOOK}/works/{rng.randrange(70)}",
        )
        for n in range(160)
    ]
    return edge_case_rows + random_rows


def stored_recommendations():
    def make_neighbor(link, score=0.5, title="old"):
        return {"title": title, "link": link, "score": score}

    rng = random.Random(11)
    links = [f"{BOOK}/works/{n}" for n in range(75)]
    edge_case_scores = [None, float("nan"), float("inf"), -0.125, 0.125, 0.285]
    neighbors_by_id = {
        hex_id(1): None,
        hex_id(2): [],
        hex_id(3): [
            None,
            make_neighbor(None),
            make_neighbor("dead"),
            make_neighbor(f"{COURSE}w3"),
            make_neighbor(None, None, None),
        ],
        hex_id(7): [
            make_neighbor(link, score) for link, score in zip(links, edge_case_scores)
        ],
        hex_id(20): [
            make_neighbor(links[1], 0.4),
            make_neighbor(links[1], 0.9),
            *map(make_neighbor, links[2:12]),
            make_neighbor(links[12], 0.1),
        ],
        "gone": [make_neighbor(links[1])],
        **{
            hex_id(100 + n): [make_neighbor(rng.choice(links), rng.random())]
            for n in range(0, 160, 2)
        },
    }
    return [
        {"id": entry_id, "neighbors": neighbors}
        for entry_id, neighbors in neighbors_by_id.items()
    ]


def harvest_runs():
    malformed_bodies = [
        None,
        "<html>",
        '{"paging": {"total": 38',
        '{"paging": {"total": 5}} extra',
        "[]",
    ]
    return [
        *(
            run(run_id, total)
            for run_id, total in [
                (1, 1301),
                (5, 100),
                (3, 250),
                (6, -5),
                (7, "200"),
                (8, 200.0),
            ]
        ),
        {**run(9, 1), "probe_status": 503},
        *(
            {**run(20 + n, 0), "probe_body": body}
            for n, body in enumerate(malformed_bodies)
        ),
    ]


def course_pages():
    maps_course = {
        "name": "Maps",
        "slug": "maps",
        "description": "rivers",
        "domainTypes": [{"subdomainId": "maps"}],
    }
    valid_records = [
        maps_course,
        {
            **maps_course,
            "name": " Maps again\n",
            "primaryLanguages": ["fr", "en"],
            "workload": 4.5,
            "Name": True,
        },
        {},
        {
            "name": None,
            "description": None,
            "slug": None,
            "domainTypes": None,
            "primaryLanguages": [None],
        },
        {
            "slug": "maps",
            "domainTypes": [{"subdomainId": None}],
            "extra": {"nested": [1]},
        },
        {"slug": "tides", "name": "Tides", "domainTypes": [{}, None]},
        {"slug": "future", "domainTypes": []},
        {"slug": "timeless"},
    ]
    partly_invalid_records = [
        maps_course,
        {"primaryLanguages": []},
        None,
        {"primaryLanguages": None},
        "text",
        {"domainTypes": [None]},
        [1],
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"elements": [{}',
        '{"elements": []}}',
        "null",
        "[]",
        {"elements": None},
    ]
    return [
        *[page(1, {"elements": valid_records})] * 2,
        page(2, {"elements": partly_invalid_records}, page_offset=100),
        *(
            page(3 + n, body, page_offset=200 + 100 * n)
            for n, body in enumerate(malformed_bodies)
        ),
        page(20, {"Elements": valid_records}, page_offset=1000),
        page(
            21,
            {"elements": valid_records},
            page_offset=1100,
            status=203,
            elapsed_ms=None,
        ),
        page(22, {"elements": valid_records}, page_offset=50),
        page(23, {"elements": valid_records}, run_id=99),
        page(
            31, {"elements": [{**maps_course, "description": ""}]}, run_id=3, hours=2030
        ),
        page(30, {"elements": valid_records}, run_id=3, hours=2030),
        page(33, {"elements": valid_records}, run_id=3, page_offset=100, hours=2030),
        page(
            32,
            None,
            run_id=3,
            page_offset=100,
            hours=2031,
            status=None,
            error_text="read timed out",
        ),
        page(34, "slow down", run_id=3, page_offset=200, hours=2039.9, status=429),
        page(35, {"elements": []}, run_id=3, page_offset=200, hours=2040.1),
        page(36, {"elements": [maps_course]}, run_id=9, hours=2100),
    ]


def book_pages():
    votes_book = {"title": "Votes é", "key": "/works/1", "subject": [*"abcde", None]}
    valid_records = [
        votes_book,
        {},
        {"title": None, "key": None, "subject": []},
        {"key": "/works/2", "subject": None},
    ]
    partly_invalid_records = [
        votes_book,
        {"subject": ["a", None, "", "c", "d", "e"]},
        {"subject": [None]},
        7,
    ]
    subjects = ["political_science", "sci-fi", "ART", "art"]
    all_tasks = itertools.product(subjects, range(0, 1000, 100))
    return [
        *(
            page(1 + n, {"works": valid_records}, subject=subject)
            for n, subject in enumerate([*subjects, "unlisted"])
        ),
        *[page(10, {"works": partly_invalid_records}, subject="art", page_offset=900)]
        * 3,
        page(11, {"works": valid_records}, subject="art", page_offset=1000),
        page(
            12,
            {"works": [{**votes_book, "title": None}]},
            subject="art",
            run_id=3,
            hours=2030,
        ),
        page(13, {"works": {}}, subject="art", run_id=5),
        page(14, "{}", subject="ART", run_id=5, status=500),
        *(
            page(100 + n, {"works": []}, 9, offset, subject=subject)
            for n, (subject, offset) in enumerate(all_tasks)
        ),
    ]


def browse_requests():
    searches = [
        None,
        "",
        " ",
        ".",
        "MAPS",
        "^intro",
        "δεδο",
        "ÉTÉ",
        "ete",
        "(",
        "*a",
        "c\\+\\+",
        "🎓",
        "^$",
        "the",
    ]
    searches += [
        "soil|МОРОЗ",
        "ma?ps r",
        "kelp|",
        "maps rivers",
        "[rs]oil",
        "(tide|kelp) maps",
        "nothing here",
    ]
    facets = [
        {},
        {"category": "maps", "level": "All", "language": ""},
        {"category": "none"},
    ]
    facets += [
        {
            "category": "maps ",
            "level": "N/A",
            "language": "en",
            "source_name": "OpenLibrary",
        }
    ]
    page_values = [
        None,
        "0",
        "-0",
        "-1",
        "abc",
        "2.9",
        " 3",
        " +5",
        "007",
        "2147483647",
        "2147483648",
        "9" * 20,
    ]
    request_params = [
        {"search_text": search, **filters}
        for search, filters in itertools.product(searches, facets)
    ]
    request_params += [
        {"page": value, "page_limit": limit}
        for value in page_values
        for limit in (None, "7", value)
    ]
    request_params += [{"page_limit": "2147483647"}]
    requests = [
        {"request_id": n, "received_at": at(n), **params}
        for n, params in enumerate(request_params * 2)
    ]
    return requests + requests[::5]


def lookup_requests():
    ids = [
        hex_id(n) for n in [1, 2, 3, 7, 20, 999, *range(100, 160), *range(100, 130, 3)]
    ]
    ids += [
        hex_id(171).upper(),
        hex_id(1) + "\n",
        " " + hex_id(1),
        "NOT-HEX",
        "abcdef" * 4,
        "gone",
        "undefined",
        "",
    ]
    request_params = itertools.product(["detail", "similar", "Detail"], ids)
    requests = [
        {
            "request_id": n,
            "received_at": at(20 + n % 3 * 2),
            "route": route,
            "course_id": course_id,
        }
        for n, (route, course_id) in enumerate(request_params)
    ]
    return requests + requests[::4]
