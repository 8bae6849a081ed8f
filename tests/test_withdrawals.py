from courseshelf.jobs.cataloging import retire
from courseshelf.jobs.harvesting import Harvest
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import copy_to_scratch_table
from tests.helpers import (
    assert_same_rows,
    at,
    entry,
    make_df,
    page,
    run,
    values,
    write_tables,
)

SUBJECTS = ["fine_art", "law", "music", "physics"]


def make_book_entry(number, category, **overrides):
    link = f"https://books.example/works/{number}"
    return entry(
        number,
        category=category,
        **{"hours": -1, "source_name": "OpenLibrary", "link": link, **overrides},
    )


def book_pages():
    """Build book pages in which only fine art has a complete listing.

    Law has a full last page (so it may be truncated), music has a malformed page and physics is missing a page.
    """
    body_overrides = {
        ("law", 900): {"works": [{"key": "/works/20"}] * 100},
        ("music", 300): "cut off {",
    }
    tasks = [
        (subject, offset) for subject in SUBJECTS for offset in range(0, 1000, 100)
    ]
    return [
        page(
            number,
            body_overrides.get((subject, offset), {"works": []}),
            page_offset=offset,
            subject=subject,
        )
        for number, (subject, offset) in enumerate(tasks[:-1])
    ]


def test_retire_archives_only_works_missing_from_complete_listings_and_is_idempotent(
    spark, tmp_path
):
    entries_by_action = {
        "retired": [
            entry(1, hours=-1),
            entry(2, hours=None, category=None),
            make_book_entry(3, "Fine Art"),
        ],
        "listed": [entry(10, hours=-1), make_book_entry(20, "Fine Art")],
        "unchecked": [
            entry(30, hours=0),
            entry(31, hours=-1, link=None),
            entry(32, hours=-1, source_name=None),
            make_book_entry(33, "Fine Art", link="https://books.example"),
            *(
                make_book_entry(40 + number, category)
                for number, category in enumerate(
                    ["Law", "Music", "Physics", "fine art", None]
                )
            ),
        ],
    }
    folder = write_tables(
        tmp_path,
        harvest_runs=[run(1, total=1)],
        book_subjects=[{"subject": subject} for subject in SUBJECTS],
        course_pages=[page(1, {"elements": [{"slug": "w10"}]})] * 2,
        book_pages=book_pages(),
    )
    harvest = Harvest.recorded(Inputs(spark, folder))
    catalog = copy_to_scratch_table(
        make_df(spark, sum(entries_by_action.values(), [])), "catalog"
    )
    # Simulate a previous attempt that was interrupted after archiving one entry.
    archive = copy_to_scratch_table(
        make_df(spark, entries_by_action["retired"][:1]), "archive"
    )

    expected = {
        (row["id"], action, at(2000 if action == "listed" else None))
        for action in entries_by_action
        for row in entries_by_action[action]
    }
    assert (
        set(values(retire(harvest, catalog, archive), "id", "action", "last_seen_at"))
        == expected
    )
    assert_same_rows(archive.read(), make_df(spark, entries_by_action["retired"]))
    assert_same_rows(
        catalog.read(),
        make_df(spark, entries_by_action["listed"] + entries_by_action["unchecked"]),
    )

    folders_before_rerun = catalog.folders(), archive.folders()
    assert "retired" not in values(retire(harvest, catalog, archive), "action")
    assert (catalog.folders(), archive.folders()) == folders_before_rerun
