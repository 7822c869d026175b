"""Column layout of the marketplace order export and of the warehouse layers."""

from __future__ import annotations

# The 61 export headers as landed (accents dropped, lower case, "_" between words), in
# export order, each with the English column name used from the bronze layer on.
EXPORT_COLUMNS: list[tuple[str, str]] = [
    ("ma_don_hang", "order_id"),
    ("ma_kien_hang", "package_id"),
    ("ngay_dat_hang", "order_date"),
    ("trang_thai_don_hang", "order_status"),
    ("san_pham_ban_chay", "is_bestseller"),
    ("nhan_xet_tu_nguoi_mua", "buyer_review"),
    ("ma_van_don", "tracking_number"),
    ("don_vi_van_chuyen", "shipping_carrier"),
    ("phuong_thuc_giao_hang", "shipping_method"),
    ("loai_don_hang", "order_type"),
    ("ngay_giao_hang_du_kien", "expected_delivery_date"),
    ("ngay_gui_hang", "ship_date"),
    ("thoi_gian_giao_hang", "actual_delivery_date"),
    ("trang_thai_tra_hang_hoan_tien", "return_status"),
    ("sku_san_pham", "product_sku"),
    ("ten_san_pham", "product_name"),
    ("can_nang_san_pham", "product_weight"),
    ("tong_can_nang", "total_weight"),
    ("sku_phan_loai_hang", "variant_sku"),
    ("ten_phan_loai_hang", "variant_name"),
    ("gia_goc", "original_price"),
    ("nguoi_ban_tro_gia", "seller_discount"),
    ("duoc_shopee_tro_gia", "shopee_discount"),
    ("tong_so_tien_duoc_nguoi_ban_tro_gia", "total_seller_discount"),
    ("gia_uu_dai", "discount_price"),
    ("so_luong", "quantity"),
    ("so_luong_san_pham_duoc_hoan_tra", "returned_quantity"),
    ("tong_gia_ban_san_pham", "total_product_price"),
    ("tong_gia_tri_don_hang_vnd", "order_total_vnd"),
    ("ma_giam_gia_cua_shop", "shop_voucher"),
    ("hoan_xu", "coins_cashback"),
    ("ma_giam_gia_cua_shopee", "shopee_voucher"),
    ("chi_tieu_combo_khuyen_mai", "combo_promo_target"),
    ("giam_gia_tu_combo_shopee", "shopee_combo_discount"),
    ("giam_gia_tu_combo_cua_shop", "shop_combo_discount"),
    ("shopee_xu_duoc_hoan", "shopee_coins_returned"),
    ("so_tien_duoc_giam_khi_thanh_toan_bang_the_ghi_no", "debit_card_discount"),
    ("trade_in_discount", "tradein_discount"),
    ("trade_in_bonus", "tradein_bonus"),
    ("phi_van_chuyen_du_kien", "shipping_fee_estimated"),
    ("trade_in_bonus_by_seller", "tradein_bonus_seller"),
    ("phi_van_chuyen_ma_nguoi_mua_tra", "shipping_fee_paid"),
    ("phi_van_chuyen_tai_tro_boi_shopee_du_kien", "shipping_subsidy"),
    ("phi_tra_hang", "return_fee"),
    ("tong_so_tien_nguoi_mua_thanh_toan", "total_paid"),
    ("thoi_gian_hoan_thanh_don_hang", "order_completed_date"),
    ("thoi_gian_don_hang_duoc_thanh_toan", "payment_date"),
    ("phuong_thuc_thanh_toan", "payment_method"),
    ("phi_co_dinh", "fixed_fee"),
    ("phi_dich_vu", "service_fee"),
    ("phi_thanh_toan", "payment_fee"),
    ("tien_ky_quy", "deposit"),
    ("nguoi_mua", "buyer_username"),
    ("ten_nguoi_nhan", "recipient_name"),
    ("so_dien_thoai", "phone_number"),
    ("tinh_thanh_pho", "province"),
    ("tp_quan_huyen", "district"),
    ("quan", "ward"),
    ("dia_chi_nhan_hang", "shipping_address"),
    ("quoc_gia", "country"),
    ("ghi_chu", "note"),
]

EXPORT_HEADERS = [raw for raw, _ in EXPORT_COLUMNS]
BRONZE_NAMES = [name for _, name in EXPORT_COLUMNS]
RAW_TO_BRONZE = dict(EXPORT_COLUMNS)

#: Columns added to every landed row: file name, load time and 1-based row in the file.
LOAD_COLUMNS = ["source_file", "loaded_at", "source_row"]

SOURCE_SYSTEM = "shopee_seller_center"

MONEY = "decimal(18,2)"
WEIGHT = "decimal(18,4)"
TOTAL = "decimal(28,2)"

#: Amount columns cast to money in silver, NULL read as 0.
MONEY_COLUMNS = [
    "original_price", "discount_price", "total_product_price", "order_total_vnd",
    "seller_discount", "shopee_discount", "total_seller_discount", "shop_voucher",
    "shopee_voucher", "coins_cashback", "shopee_combo_discount", "shop_combo_discount",
    "debit_card_discount", "tradein_discount", "shipping_fee_estimated", "shipping_fee_paid",
    "shipping_subsidy", "total_paid", "fixed_fee", "service_fee", "payment_fee", "deposit",
]

#: Export time columns that silver reads as timestamps.
TIME_COLUMNS = ["order_date", "expected_delivery_date", "actual_delivery_date",
                "order_completed_date", "payment_date"]

#: Discount columns summed into total_discount (the vouchers and the two per-unit
#: discounts are left out on purpose, as the export double-counts them).
DISCOUNT_PARTS = ["total_seller_discount", "shopee_combo_discount", "shop_combo_discount",
                  "debit_card_discount", "tradein_discount", "coins_cashback"]

SILVER_ORDER_COLUMNS = [
    "order_id", "package_id", "tracking_number", "order_date", "expected_delivery_date",
    "actual_delivery_date", "order_completed_date", "payment_date", "order_status",
    "order_type", "return_status", "order_type_clean", "return_status_clean", "product_sku",
    "product_name", "variant_sku", "variant_name", "product_weight", "original_price",
    "discount_price", "quantity", "total_product_price", "order_total_vnd", "seller_discount",
    "shopee_discount", "total_seller_discount", "shop_voucher", "shopee_voucher",
    "coins_cashback", "shopee_combo_discount", "shop_combo_discount", "debit_card_discount",
    "tradein_discount", "shipping_carrier", "shipping_method", "shipping_fee_estimated",
    "shipping_fee_paid", "shipping_subsidy", "buyer_username", "recipient_name",
    "phone_number", "province", "district", "ward", "shipping_address", "country",
    "payment_method", "total_paid", "fixed_fee", "service_fee", "payment_fee", "deposit",
    "is_bestseller", "buyer_review", "note", "_source_system", "source_loaded_at",
    "total_discount", "_silver_loaded_at", "_row_num", "source_file", "loaded_at",
    "source_row",
]
