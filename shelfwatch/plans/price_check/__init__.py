"""Price check pipeline: priority products that nearby sellers have in stock below our cost."""
