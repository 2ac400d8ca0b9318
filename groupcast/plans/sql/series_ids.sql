-- uses: renewal_panel
SELECT * FROM series
