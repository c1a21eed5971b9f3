WITH {{coverage}}
SELECT * FROM post_coverage
