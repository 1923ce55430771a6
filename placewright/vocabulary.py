"""OpenStreetMap tag keys and values referenced by the rules."""


def _split_words(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# amenity values for street furniture.
FURNITURE = _split_words("""
    bench feeding_place grit_bin hunting_stand shelter ticket_validator vending_machine
    waste_basket waste_disposal
""")

# information values for boards, maps and signposts.
SIGNS = _split_words("""
    audioguide board guidepost map route_marker signpost tactile_map tactile_model terminal
""")

# man_made values for technical objects that are not points of interest.
TECHNICAL_OBJECTS = _split_words("""
    clearcut cutline dyke embankment flagpole insect_hotel manhole pipeline planter
    pumping_station street_cabinet surveillance survey_point telephone_box water_tap
""")

# Public facilities that qualify as places even without a name.
UTILITIES = {
    "amenity": _split_words("""
        atm charging_station drinking_water parcel_locker parking parking_entrance post_box
        recycling taxi toilets
    """),
    "leisure": ("playground",),
    "emergency": ("defibrillator",),
    "highway": ("rest_area", "services"),
}

# Facilities that remain useful for navigation even while closed.
MAJOR_FACILITIES = {
    "amenity": _split_words("""
        arts_centre college concert_hall convention_center courthouse ferry_terminal hospital
        library museum opera_house planetarium sports_centre stadium theater theatre townhall
        university
    """),
    "tourism": ("aquarium", "theme_park", "zoo"),
    "leisure": ("sports_centre", "stadium", "water_park"),
    "railway": ("station",),
    "aeroway": ("aerodrome",),
}

# Tags for areas that users search for by name.
SEARCHABLE_AREA_TAGS = {
    "landuse": _split_words("""
        allotments cemetery military orchard quarry recreation_ground village_green vineyard
        winter_sports
    """),
    "leisure": _split_words("""
        beach_resort common disc_golf_course dog_park garden golf_course marina miniature_golf
        nature_reserve park pitch recreation_ground sports_centre stadium track water_park
    """),
    "amenity": _split_words("""
        arts_centre college community_centre events_venue exhibition_centre grave_yard hospital
        marketplace place_of_worship school university
    """),
    "tourism": _split_words(
        "aquarium attraction camp_site caravan_site picnic_site theme_park zoo"
    ),
    "historic": _split_words(
        "archaeological_site battlefield castle fort memorial monument ruins"
    ),
}

# landuse values for generic land cover or zoning.
GENERIC_LANDUSE = _split_words("""
    basin brownfield commercial construction depot farmland farmyard forest garages grass
    greenfield heath industrial landfill meadow railway reservoir residential scrub
""")

# building values that indicate the building's function.
FUNCTIONAL_BUILDINGS = _split_words("""
    civic college commercial fire_station government hospital hotel industrial kindergarten
    office retail school sports_hall stadium train_station transportation university warehouse
""")

# building values for places of worship.
RELIGIOUS_BUILDINGS = _split_words("cathedral chapel church mosque synagogue temple")

# natural values that qualify a named feature as a place.
NATURAL_FEATURES = _split_words("""
    bare_rock bay beach cape cave_entrance cliff desert dune geyser glacier gorge hot_spring peak
    peninsula rock sinkhole spring stone tree valley volcano water waterfall wood
""")

# company values for information technology firms.
IT_COMPANIES = _split_words(
    "computer it software software_development tech technology web_development"
)

# Relation member roles for a site's access points and for its representative member.
ACCESS_ROLES = ("access", "entrance", "entry", "exit")
OUTLINE_ROLES = ("building", "outer", "parking", "perimeter", "site")

# Relation types that group places into a site, and those that define an area.
SITE_RELATIONS = ("site", "parking")
AREA_RELATIONS = ("multipolygon", "boundary")

# Tags that select a raw element as a place candidate. ``None`` matches any value.
PLACE_SELECTORS: dict[str, tuple[str, ...] | None] = {
    **dict.fromkeys(_split_words("""
            amenity shop tourism leisure office craft healthcare historic natural aeroway cuisine
            man_made disused:amenity disused:tourism disused:leisure construction:amenity
            construction:tourism construction:leisure
        """)),
    "highway": UTILITIES["highway"],
    "railway": ("station", "halt"),
    "emergency": UTILITIES["emergency"],
    "landuse": SEARCHABLE_AREA_TAGS["landuse"],
    "building": FUNCTIONAL_BUILDINGS + RELIGIOUS_BUILDINGS,
}

# Tag keys for contact details, which may also have a "contact:" prefix.
CONTACTS = ("website", "phone", "email")

# Suffixes of name:* keys that are not language codes.
NAME_QUALIFIERS = _split_words(
    "etymology source botanical prefix genitive left right signed"
)

# Additional name keys, mapped to their variant type.
NAME_VARIANTS = {
    "alt_name": "alternate",
    "nickname": "alternate",
    "official_name": "official",
    "short_name": "short",
    "loc_name": "local",
    "reg_name": "regional",
    "int_name": "international",
}

# Profile URL prefixes and hostnames of social platforms.
SOCIAL_PROFILES = {
    "facebook": "https://www.facebook.com/",
    "instagram": "https://www.instagram.com/",
    "twitter": "https://x.com/",
    "linkedin": "https://www.linkedin.com/company/",
    "youtube": "https://www.youtube.com/",
    "tiktok": "https://www.tiktok.com/@",
}
SOCIAL_HOSTS = _split_words("""
    facebook.com instagram.com twitter.com x.com linkedin.com youtube.com tiktok.com
""")

# Keywords in a mapper's note that suggest the place has closed or no longer exists.
CLOSURE_WORDS = (
    "closed",
    "geschlossen",
    "demolished",
    "abgerissen",
    "weg",
    "nicht mehr",
    "does not exist",
)

# information values and lowercase name patterns (SQL LIKE) that identify staffed tourist offices.
TOURIST_OFFICES = ("office", "visitor_centre", "visitor_center")
TOURIST_OFFICE_NAMES = (
    "%office du tourisme%",
    "%fremdenverkehr%",
    "%syndicat d'initiative%",
    "%tourist%info%",
    "%visitor%cent%",
)

# Categories that must never appear in a release.
FURNITURE_CATEGORIES = _split_words("""
    bench board feeding_place grit_bin guidepost hunting_stand shelter ticket_validator
    waste_basket waste_disposal
""")

# Taxonomy roots displayed as separate groups on a map.
MAP_GROUPS = _split_words("food retail health lodging culture civic transport")

# Tag keys that identify a landmark's type.
LANDMARK_TYPE_KEYS = _split_words("""
    aeroway railway amenity tourism historic leisure shop public_transport station
""")

# Values of those keys that identify a subunit of a landmark.
LANDMARK_SUBUNITS = _split_words("""
    academy baggage_claim bar cafe check-in fast_food gate lounge office parking parking_space
    platform restaurant security shop stop_position terminal ticket training
""")

# Landmark tag keys needed for geocoding, in addition to all name:* keys.
GEOCODER_KEYS = (
    *_split_words(
        "name alt_name official_name short_name old_name int_name nat_name loc_name"
    ),
    *_split_words("wikidata wikipedia brand:wikidata operator:wikidata"),
    *_split_words("iata icao ref uic_ref ibnr network"),
    *LANDMARK_TYPE_KEYS,
    *_split_words("building landuse brand operator"),
    *_split_words("addr:street addr:housenumber addr:postcode addr:city addr:country"),
    *_split_words("wheelchair opening_hours website phone level access"),
)
