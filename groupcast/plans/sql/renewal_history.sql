-- uses: renewal_panel
SELECT * FROM history
