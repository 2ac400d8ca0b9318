-- uses: renewal_panel
SELECT * FROM monthly
