SELECT
    entry_id,
    'Typology: ' || typology || '. ' || description || ' Indicators: ' || indicators AS document,
    typology,
    risk_level,
    NULL::VARCHAR AS entry_source
FROM typologies
