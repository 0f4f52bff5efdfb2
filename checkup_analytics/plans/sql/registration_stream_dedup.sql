-- One booking per visit: greatest time (NULL lowest), then the greatest row.
SELECT DISTINCT ON (vid) * FROM bookings ORDER BY vid, yysj DESC NULLS LAST, cid DESC NULLS LAST, bz_sfzhm DESC NULLS LAST, bz_bm1 DESC NULLS LAST, bz_bm2 DESC NULLS LAST, dwdm DESC NULLS LAST, cust_name DESC NULLS LAST, cust_xb DESC NULLS LAST, cust_csrq DESC NULLS LAST, cust_zy DESC NULLS LAST, cust_gzhy DESC NULLS LAST, yydjr DESC NULLS LAST, yydjsj DESC NULLS LAST, jjzh DESC NULLS LAST, status DESC NULLS LAST, qtdjr DESC NULLS LAST, qtdjsj DESC NULLS LAST, tjsj DESC NULLS LAST, tjzzsj DESC NULLS LAST, member_type DESC NULLS LAST, print_time DESC NULLS LAST
