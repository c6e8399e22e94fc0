-- One row per frame row and ticker, with NaN as null.
SELECT ticker, poll_id, polled_at, bar_time,
       nullif(COLUMNS(['open_price', 'high_price', 'low_price', 'close_price', 'volume']), 'NaN'::DOUBLE)
FROM bar_frames
UNPIVOT INCLUDE NULLS ((open_price, high_price, low_price, close_price, volume) FOR ticker IN (
    (zqva_open, zqva_high, zqva_low, zqva_close, zqva_volume) AS ZQVA,
    (xqbr_open, xqbr_high, xqbr_low, xqbr_close, xqbr_volume) AS XQBR,
    (qzlm_open, qzlm_high, qzlm_low, qzlm_close, qzlm_volume) AS QZLM,
    (zxko_open, zxko_high, zxko_low, zxko_close, zxko_volume) AS ZXKO,
    (qxte_open, qxte_high, qxte_low, qxte_close, qxte_volume) AS QXTE,
    (xzpu_open, xzpu_high, xzpu_low, xzpu_close, xzpu_volume) AS XZPU,
    (zqnd_open, zqnd_high, zqnd_low, zqnd_close, zqnd_volume) AS ZQND,
    (qzwi_open, qzwi_high, qzwi_low, qzwi_close, qzwi_volume) AS QZWI,
    (xqgy_open, xqgy_high, xqgy_low, xqgy_close, xqgy_volume) AS XQGY,
    (zxhf_open, zxhf_high, zxhf_low, zxhf_close, zxhf_volume) AS ZXHF))
