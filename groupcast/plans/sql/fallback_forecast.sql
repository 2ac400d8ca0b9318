-- uses: renewal_panel
-- RunDate is the run time, not part of the comparison.
SELECT * EXCLUDE (ModelName) FROM published WHERE ModelName IS NULL
