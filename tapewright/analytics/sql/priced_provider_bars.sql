-- The provider bars that have a usable close.
FROM ${provider_bars} WHERE close_price > 0
