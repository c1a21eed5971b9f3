WITH {{payloads}},
{{mentions}},
{{landed_posts}}
SELECT * FROM first_sightings
