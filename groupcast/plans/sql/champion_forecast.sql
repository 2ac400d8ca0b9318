-- uses: renewal_panel
-- RunDate is the run time, not part of the comparison.
SELECT * FROM published WHERE ModelName IS NOT NULL
