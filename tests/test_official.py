"""Official neighbourhood names: spelling first, then location. All names are made up."""

from rentscope.operators.official import official_neighbourhoods

OFFICIAL = ["Bélsa Bay", "Loka", "Loke", "Łódka", "North End", "north end"]


def test_spellings_and_locations(spark):
    rows = [
        (1, "Loka", 10.0, 10.0), (2, "Loke", 20.0, 20.0), (3, "Bélsa Bay", 30.0, 30.0), (4, "North End", 5.0, 5.0),
        (5, " BELSA   bay ", None, None), (6, "Belsa Bay!", 0.0, 0.0), (7, "lodka", 9.0, 9.0), (8, "Lokx", 19.0, 19.0),
        (9, None, 29.0, 30.0), (10, "Unmapped area", 6.0, 6.0), (11, "NORTH END", 6.0, 6.0), (12, "Unmapped area", 91.0, 0.0),
        (13, "north end", 7.0, 7.0), (14, "Lok", 10.0, 11.0), (15, "", 10.0, 10.0), (16, "Bélsa Bay", 1.0, 1.0),
    ]
    listings = spark.createDataFrame(rows, "id long, neighbourhood_cleansed string, latitude double, longitude double")
    names = spark.createDataFrame([(n,) for n in OFFICIAL], "neighbourhood string")
    got = {r.id: (r.official_name, r.matched_by) for r in official_neighbourhoods(listings, names).collect()}
    assert got == {
        1: ("Loka", "exact"), 2: ("Loke", "exact"), 3: ("Bélsa Bay", "exact"), 4: ("North End", "exact"),
        5: ("Bélsa Bay", "spelling"), 6: ("Bélsa Bay", "spelling"), 7: ("Loka", "location"), 8: ("Loke", "location"),
        9: ("Bélsa Bay", "location"), 10: ("north end", "location"), 11: ("north end", "location"), 12: (None, None),
        13: ("north end", "exact"), 14: ("Loka", "location"), 15: ("Loka", "location"), 16: ("Bélsa Bay", "spelling")}
    assert official_neighbourhoods(listings, names.where("false")).where("official_name is not null").count() == 0
