"""Coupon redemption model: training data, fitting, evaluation and prediction."""
