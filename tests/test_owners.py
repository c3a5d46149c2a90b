"""Owners under several spellings. All names are made up."""

import random
from lodgewatch.plans import jobs
from tests.conftest import data_dir

SCHEMA = "parcel_id long, owner_name string, street_name string"


def made_up_owners(rng):
    """(owner, name, street) rows: some owners have a second spelling, some a namesake."""
    word = lambda: "".join(rng.choice(["BA", "KOR", "LIN", "MEV", "TO", "ZU", "RAS", "EN"]) for _ in range(rng.randint(3, 4)))
    rows = []
    for owner in range(400):
        surname, given, initial, street = word(), word(), rng.choice("ABCDE"), f"{word()} ST"
        rows.append((owner, f"{surname}, {given} {initial}", street))
        if owner % 4 == 0:
            cut = rng.randrange(1, len(surname))
            second = rng.choice([f"{surname[:cut]}{surname[cut + 1:]}, {given} {initial}", f"{surname}, {given}", f"{surname}, {given} {initial}{word()} & {word()}"])
            # Without its middle initial a name is only known by its street.
            elsewhere = [] if second == f"{surname}, {given}" else [f"{word()} ST"]
            rows.append((owner, second, rng.choice([street, street, *elsewhere])))
        elif owner % 4 == 1:
            rows.append((1000 + owner, f"{surname}, {given} {chr(ord(initial) + 5)}", f"{word()} ST"))
        elif owner % 4 == 2:
            rows += [(2000 + 9 * owner + i, f"{owner}{i} {surname} HOLDINGS LLC", f"{word()} ST") for i in range(2)]
    return rows


def test_every_named_parcel_has_an_owner(spark):
    tables = data_dir("odd")
    named = [r["parcel_id"] for r in spark.read.parquet(f"{tables}/parcels.parquet").collect() if (r["owner_name"] or "").strip()]
    assert sorted(r["parcel_id"] for r in jobs.owner_identities(spark, tables).collect()) == sorted(named)
