-- uses: renewal_panel
SELECT uID, t, ds, renewal_rate FROM modelled
