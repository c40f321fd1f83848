"""Model chains over a folder of raw tables, and the jobs that run them."""

from shoplens.plans.models import ShopModels

__all__ = ["ShopModels"]
