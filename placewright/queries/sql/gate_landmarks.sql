-- The patterns hold the type keys, the lifecycle prefixes and the values that mark a sub-unit.
SELECT
    line_id,
    bool_or(
        key SIMILAR TO 'disused|abandoned|demolished|razed|removed|end_date'
        OR key = 'operational_status' AND value IN ('closed', 'out_of_service')
        OR key SIMILAR TO (
            '(disused|abandoned|demolished|razed|removed|construction|proposed|planned):'
            || '(aeroway|railway|amenity|tourism|historic|leisure|shop|public_transport|station|building)'
        )
    ) AS inactive,
    NOT bool_or(key SIMILAR TO '(?s)name(:.*)?|(official|short|int)_name|brand' AND value != '') AS nameless,
    bool_or(
        key SIMILAR TO 'aeroway|railway|amenity|tourism|historic|leisure|shop|public_transport|station'
        AND value SIMILAR TO (
            'academy|baggage_claim|bar|cafe|check-in|fast_food|gate|lounge|office|parking|'
            || 'parking_space|platform|restaurant|security|shop|stop_position|terminal|ticket|training'
        )
    ) AS subunit,
    NOT (inactive OR nameless OR subunit) AS passed
FROM classify_landmarks
JOIN feature_tags USING (line_id)
GROUP BY line_id
