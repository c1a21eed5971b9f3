WITH panel AS (SELECT * FROM prior_panel),
{{scored}},
{{sentiment}},
{{merged_panel}}
SELECT * FROM merged_panel
