WITH {{coverage}}
SELECT * FROM bar_coverage
