"""A tiny invented publication corpus written as the five raw tables.

All names, titles and numbers are made up for the tests.
"""

import os

ARTICLES = [
    # id, author, journal, title, year, pages, url
    ("journals/as/K10", "Oriel Fenwick|Tamsin Rook", "Appl. Syst.", "Locks for canal boats", "2019", "1-10", "db/k10"),
    ("journals/tide/K11", "Oriel Fenwick", "J. Tidal Data Eng.", "Moon  tables", " 2020 ", "11-20", "db/k11"),
    ("journals/tide/K12", "Bram Sedge|Óriel Fenwick", "J. Tidal Data Eng.", "Buoys that count waves", "2020", None, "db/k12"),
    ("journals/tide/K13", "Wilf Harrow", "J. Tidal Data Eng.", "Salt in old sensors", "2019.0", "e1", "db/k13"),
    ("journals/none/K14", "Nell Quay", None, "A paper in no journal", "2021", "1", "db/k14"),
    ("journals/lamp/K15", None, "Lantern Makers Quarterly Notes", "Wicks compared", "2021", "2", "db/k15"),
    ("journals/as/K10", "Piet Marsh", "appl. syst.", "Locks, a second record under one key", "2018", "3", "db/k10b"),
    ("journals/as/K17", "Tamsin Rook", "Appl. Syst.", "  ", "2018", "3", "db/k17"),
]

PAPERS = [
    ("conf/kqrs/M1", "Oriel Fenwick|Greta Shoal", "KQRS", "Indexing kelp", "2019", "1-5", "db/m1"),
    ("conf/kqrs/M2", "Greta Shoal", "KQRS (best of volume)", "Pruning kelp", "2020", "6-9", "db/m2"),
    ("conf/lmuv/M3", "Hugo Tarn", "LMUV", "Maps without north", "2020", None, "db/m3"),
    ("conf/ptwx/M4", "Isla Brack|Oriel Fenwick", "PTWX", "Queues on a pier", "2021", None, "db/m4"),
    ("conf/glass/M5", "Jory Dune", "Glasshouse Workshop", "Humid disks", "n.d.", None, "db/m5"),
    ("conf/none/M6", "Keir Wold", " ", "A paper at no conference", "2021", None, "db/m6"),
    ("conf/none/M7", "Lena Foss", "(Evening Session)", "A paper in brackets", "2021", None, "db/m7"),
]

JOURNAL_RANKINGS = [
    # sourceid, title, publisher, country, quartile, area, sjr, citescore, h, docs, docs3, refs, cites3, citable3, cpd2, rpd
    (7001, "Applied Systems", "Heron Press ", "NL", "Q2", "Engineering", "0,7", "3.6", "58", "64", "190", "2100", "410", "180", "1.9", "32.8"),
    (7002, "Journal of Tidal Data and Coastal Engineering", "Saltmarsh", "IE", "Q1", "Engineering", "0.84", "-", "71", "85", "240", "3300", "700", "233", "2.8", ""),
    (7003, "Lantern Makers Quarterly Review", None, None, None, "Crafts", None, None, None, None, None, None, None, None, None, None),
    (7004, "Applied Systems", "Second Listing", "XX", "Q4", "Other", "0.2", "0.3", "2", "3", "4", "5", "6", "7", "0.8", "0.9"),
]

CONFERENCE_RANKINGS = [
    # entry_id, title, acronym, source, rank, listing_url, primary_for
    (1, " Kelp Queries and Reef Storage", "KQRS", "List A", "A", "none", "4605"),
    (2, " Lighthouse Maps", "lmuv ", "List A", "A*", "none", "4605"),
    (3, " Pier Traffic", "PTWX", "List A", "A*", "none", "0806"),
]

RESEARCH_FIELDS = [
    ("46", "Harbour  and river computing"),
    (" 4605", "Tide tables"),
    ("460501", "Tide gauges"),
    ("4605", "The same code again"),
    ("0806", "Lock keeping"),
    ("", "No code"),
    ("REED", "   "),
]

PUBLICATION_SCHEMA = "id string, author string, {venue} string, title string, year string, pages string, url string"
JOURNAL_RANKING_SCHEMA = (
    "sourceid long, title string, publisher string, country string, best_quartile string, best_subject_area string, "
    "sjr_index string, citescore string, h_index string, total_docs string, total_docs_3y string, total_refs string, "
    "total_cites_3y string, citable_docs_3y string, cites_per_doc_2y string, refs_per_doc string"
)
CONFERENCE_RANKING_SCHEMA = (
    "entry_id long, title string, acronym string, source string, rank string, listing_url string, primary_for string"
)


def write_fixture(spark, folder):
    """Write the five raw tables (one file each) under ``folder``."""
    tables = {
        "journal_articles": (ARTICLES, PUBLICATION_SCHEMA.format(venue="journal")),
        "conference_papers": (PAPERS, PUBLICATION_SCHEMA.format(venue="booktitle")),
        "journal_rankings": (JOURNAL_RANKINGS, JOURNAL_RANKING_SCHEMA),
        "conference_rankings": (CONFERENCE_RANKINGS, CONFERENCE_RANKING_SCHEMA),
        "research_fields": (RESEARCH_FIELDS, "code string, description string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
