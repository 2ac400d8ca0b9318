-- uses: renewal_panel
SELECT Renewal_Month, t, act_max_t FROM axis
