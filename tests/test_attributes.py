"""Tests for names, contacts, lifecycle and confidence. All handles and addresses are synthetic."""

from placewright.functions import attributes
from tests.support.rows import assert_per_feature, features


def test_name_falls_back_to_brand_but_not_operator(spark):
    assert_per_feature(
        spark,
        attributes.NAME,
        {"name=|brand=B": "", "brand=B": "B", "operator=O": None},
    )


def test_common_names(spark):
    cases = {
        "name=A|name:de=B|name:zh-Hant=丙|int_name=D": {
            "de": "B",
            "zh-Hant": "丙",
            "int_name": "D",
        },
        "name:left=A|name:etymology:wikidata=Q1|name:fr=|old_name:de=B": {},
        "name:alt_name=A|alt_name=B": {"alt_name": "B"},
        "name:alt_name=A|alt_name=": {"alt_name": "A"},
    }
    assert_per_feature(spark, attributes.COMMON_NAMES, cases)


def test_name_rules(spark):
    cases = {
        "name=A|short_name=|int_name:de=B|alt_name:de:old=C|alt-name=D": None,
        "nickname=A|alt_name=A": [["alternate", None, "A"], ["alternate", None, "A"]],
        "official_name:fr=A|loc-name:de=B": [
            ["local", "de", "B"],
            ["official", "fr", "A"],
        ],
        "reg_name=A|int_name=B": [
            ["international", None, "B"],
            ["regional", None, "A"],
        ],
    }
    assert_per_feature(
        spark,
        f"transform({attributes.NAME_RULES}, r -> array(r.variant, r.language, r.value))",
        cases,
    )


def test_brand(spark):
    cases = {
        "brand=B|brand:wikidata=Q1|brand:wikipedia=en:B|brand:ja=ビ|brand:en:short=b": {
            "wikidata": "Q1",
            "names": {"primary": "B", "common": {"ja": "ビ"}, "rules": None},
        },
        "name=A|wikidata=Q2": {
            "wikidata": None,
            "names": {"primary": None, "common": {}, "rules": None},
        },
    }
    assert_per_feature(spark, attributes.BRAND, cases)


def test_addresses(spark):
    base_address = dict(
        freeform=None, locality=None, postcode=None, region=None, country="MC"
    )
    cases = {
        "addr:street=Quay|addr:housenumber=1|addr:country=FR": [
            base_address | {"freeform": "Quay 1"}
        ],
        "addr:street=Quay|addr:city=Port": [
            base_address | {"freeform": "Quay", "locality": "Port"}
        ],
        "addr:postcode=|addr:housenumber=1": [base_address | {"postcode": ""}],
        "addr:housenumber=1": [],
    }
    assert_per_feature(spark, attributes.addresses("'MC'"), cases)


def test_contacts_prefer_unprefixed_tag_and_are_not_split(spark):
    cases = {
        "phone=1;2|contact:phone=3": ["1;2"],
        "phone=|contact:phone=3": [""],
        "contact:phone=3": ["3"],
        "": [],
    }
    assert_per_feature(spark, attributes.contact_list("phone"), cases)


def test_social_links(spark):
    cases = {
        "": [],
        "facebook=Corner|instagram=\N{NO-BREAK SPACE}@corner ": [
            "https://www.facebook.com/Corner",
            "https://www.instagram.com/corner",
        ],
        "contact:facebook= |facebook=Corner": [],
        "contact:x=new|twitter=old": ["https://x.com/new"],
        "youtube=HTTP://video.example/a|tiktok=HTTP://video.example/a": [
            "HTTP://video.example/a"
        ],
        "facebook=WWW.corner.example|youtube=box.com/a": [
            "https://WWW.corner.example",
            "https://box.com/a",
        ],
        "linkedin=In/someone": ["https://www.linkedin.com/In/someone"],
        "linkedin=corner": ["https://www.linkedin.com/company/corner"],
        "tiktok=@//@corner": ["https://www.tiktok.com/@@corner"],
    }
    assert_per_feature(spark, attributes.SOCIALS, cases)


def test_payment_methods(spark):
    payment_tags = "payment:notes=only|payment:cash=yes|payment:coins=no|payment:app=Yes|payment:a:b=yes"
    assert_per_feature(
        spark,
        attributes.PAYMENT_METHODS,
        {payment_tags: ["cash", "notes"], "payment=yes": []},
    )


def test_lifecycle_is_independent_of_operating_status(spark):
    landmark = "area|name=Opera|wikidata=Q1"
    cases = {
        f"{landmark}|amenity=theatre|renovation=no": [
            "renovation",
            "temporarily_unavailable",
        ],
        f"{landmark}|construction:amenity=theatre": [
            "reconstruction",
            "temporarily_unavailable",
        ],
        f"{landmark}|amenity=theatre|reopening_date=2027": [
            "temporary_closure",
            "temporarily_unavailable",
        ],
        f"{landmark}|disused:aeroway=aerodrome": [None, "temporarily_unavailable"],
        f"{landmark}|amenity=theatre|disused=no|construction=": [None, "active"],
        "amenity=cafe|disused=yes": ["renovation", "active"],
    }
    assert_per_feature(
        spark,
        f"array({attributes.LIFECYCLE_STATE}, {attributes.OPERATING_STATUS})",
        cases,
    )
