-- The lists are the tag values of furniture, signs, technical objects and public utilities.
SELECT
    line_id,
    (t['amenity'] IN (
        'bench', 'feeding_place', 'grit_bin', 'hunting_stand', 'shelter', 'ticket_validator',
        'vending_machine', 'waste_basket', 'waste_disposal'
    )) IS TRUE AS is_furniture,
    (coalesce(t['tourism'], 'information') = 'information' AND t['information'] IN (
        'audioguide', 'board', 'guidepost', 'map', 'route_marker', 'signpost', 'tactile_map',
        'tactile_model', 'terminal'
    )) IS TRUE AS is_sign,
    (t['man_made'] IN (
        'clearcut', 'cutline', 'dyke', 'embankment', 'flagpole', 'insect_hotel', 'manhole',
        'pipeline', 'planter', 'pumping_station', 'street_cabinet', 'surveillance', 'survey_point',
        'telephone_box', 'water_tap'
    )) IS TRUE AS is_technical,
    (t['amenity'] IN (
        'atm', 'charging_station', 'drinking_water', 'parcel_locker', 'parking', 'parking_entrance',
        'post_box', 'recycling', 'taxi', 'toilets'
    ) OR t['leisure'] = 'playground' OR t['emergency'] = 'defibrillator'
        OR t['highway'] IN ('rest_area', 'services')) IS TRUE AS is_utility
FROM parsed_features
