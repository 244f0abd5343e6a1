SELECT sk_offer, area, area_category
FROM offer_history JOIN ${area_bands} ON area > above AND area <= up_to
