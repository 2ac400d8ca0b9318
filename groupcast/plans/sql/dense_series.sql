-- uses: renewal_panel
SELECT uID, t, ds, renewal_rate, hist_cnt, hist_cnt_v2 FROM dense
